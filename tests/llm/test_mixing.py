import random
from collections import Counter

import pytest

from fleetfolio.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    random_words,
)
from tests.support import assert_same_rows, collect_as_dict, collect_records

SCHEMA = "doc_id long, text string, source string"
SOURCE_COUNTS = {"Z": 300, "a": 3, "b": 40, "c": 1, "￿": 25, "😀": 60, None: 12}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    rows = [
        (n, " \t".join(random_words(rng, rng.randrange(1, 40))), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, None, "a"),
        (901, " ", "blank"),
        (None, "no id", "b"),
        rows[0],
        (902, "long\n" * 5000, "Z"),
    ]
    return documents(spark, rows, SCHEMA)


def compute_reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_meets_token_budget_regardless_of_partitioning(corpus, configure):
    weights_df = cyclic_weights(corpus, (1, 2, 3))
    weight_by_source = collect_as_dict(weights_df, "source", "weight")
    assert weight_by_source == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "blank": 1,
        "c": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }
    plan_df = plan_mix(corpus, weights_df)
    rows = collect_records(plan_df)
    sizes = Counter()
    planned_tokens = Counter()
    output_tokens = Counter()
    for row in rows:
        assert (
            row["size"] == len((row["text"] or "").split())
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sizes[row["source"]] += row["size"]
        planned_tokens[row["source"]] += row["taken"]
    targets = compute_reference_targets(sizes, weight_by_source)
    assert len(rows) == corpus.count()
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert all(
        abs(planned_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row["source"] for row in rows if row["taken"] % max(row["size"], 1)
            ).values()
        )
        == 1
    )
    assert_colliding_columns_preserved(rows)

    for row in collect_records(apply_mix_plan(plan_df)):
        assert len(row["text"].split()) == row["taken"] and 0 <= row["epoch"] < 3
        output_tokens[row["source"]] += row["taken"]
    assert output_tokens == planned_tokens

    configure({"spark.sql.shuffle.partitions": "1"})
    assert_same_rows(plan_mix(corpus.repartition(5), weights_df), plan_df)


def test_unweighted_sources_are_not_sampled_even_when_others_are_exhausted(spark):
    docs = documents(
        spark,
        [(1, "a b", "small"), (2, "c " * 50, "unweighed"), (3, "d", "zero")],
        SCHEMA,
    )
    weights_df = spark.createDataFrame(
        [("small", 1.0), ("zero", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    assert collect_as_dict(
        plan_mix(docs, weights_df, max_epochs=2), "doc_id", "taken"
    ) == {1: 4, 2: 0, 3: 0}
