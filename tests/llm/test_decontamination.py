import random
import re

import pytest

from fleetfolio.llm.decontamination import measure_contamination, drop_contaminated
from fleetfolio.llm.positional_index import PositionalIndex
from tests.llm.support import (
    ASCII_LOWER,
    assert_colliding_columns_preserved,
    documents,
    random_words,
)
from tests.support import collect_records

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def occurrences(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        unmatched = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            unmatched = unmatched[word == unmatched[0] :]
            if not unmatched:
                yield from range(start, end)
                break


def brute_force_overlap(text, items, window, slop):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        for start in range(max(len(item) - window + 1, bool(item))):
            positions = set(occurrences(words, item[start : start + window], slop))
            matched_positions |= positions
            matched_ids |= (
                {str(item_id)} if positions and item_id is not None else set()
            )
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 600), (2, 10**6)])
def test_overlap_matches_brute_force(spark, tmp_path, slop, block_bytes):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), 6)))
        for doc_id in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "?!"),
        (None, "Ünï_CODE,x"),
        (7, "ünï code"),
        (7, "Ünï code"),
        rows[0],
    ]
    rows += [(203, "filler " * 100_000 + "Ünï code")]
    items = [
        (item_id, " ".join(random_words(rng, rng.randrange(3, 9), 6)))
        for item_id in range(5, 25)
    ]
    items += [
        (1, None),
        (2, "..."),
        (3, "Ünï-Code"),
        (3, "Ünï code"),
        (None, "w0 w0"),
        (4, "never seen"),
    ]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=2000
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))

    actual = measure_contamination(
        index, documents(spark, items, ITEM_SCHEMA), 5, slop, block_bytes
    ).collect()
    expected = [
        (doc_id, *brute_force_overlap(text, items, 5, slop)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_search_flags_exact_matches_and_respects_document_boundaries(spark, tmp_path):
    rows = [
        (1, "x a b c d y"),
        (2, "a b - extra - c"),
        (3, "a b"),
        (4, "c d"),
        (5, "c b a"),
    ]
    index = PositionalIndex.build(
        documents(spark, rows).coalesce(1), str(tmp_path / "index")
    )
    matches_df = index.search(
        documents(spark, [(9, "a b c d")], ITEM_SCHEMA), window=3, slop=1
    )
    actual = matches_df.select(
        "key.doc_id", "item_id", "start", "end", "exact"
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, "9", 1, 5, True), (2, "9", 0, 4, False)]


def test_job_count_does_not_scale_with_item_block_count(spark, tmp_path):
    rows = [(i, f"a{i} b{i} c") for i in range(30)]
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    items_df = documents(spark, [*rows, (30, "never seen"), (31, None)], ITEM_SCHEMA)
    sc = spark.sparkContext

    def count_search_jobs(block_bytes):
        sc.setLocalProperty("spark.jobGroup.id", f"search-{block_bytes}")
        try:
            actual = (
                index.search(items_df, block_bytes=block_bytes)
                .select("key.doc_id", "item_id")
                .collect()
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(map(tuple, actual)) == [(i, str(i)) for i in range(30)]
        return len(sc.statusTracker().getJobIdsForGroup(f"search-{block_bytes}"))

    assert count_search_jobs(block_bytes=1) <= count_search_jobs(block_bytes=1000) + 1


@pytest.mark.parametrize(
    ("items", "n_kept"), [([(1, "the answer")], 3), ([(1, None)], 5), ([], 5)]
)
def test_drop_contaminated_evaluates_each_row_independently(spark, items, n_kept):
    rows = [
        (1, "The answer!"),
        (1, "clean"),
        (None, "so the answer is"),
        (None, "clean too"),
        (2, None),
    ]
    clean_rows = collect_records(
        drop_contaminated(documents(spark, rows), documents(spark, items, ITEM_SCHEMA))
    )
    assert len(clean_rows) == n_kept and {"clean", "clean too", None} <= {
        row["text"] for row in clean_rows
    }
    assert_colliding_columns_preserved(clean_rows)
