"""Test the corpus queries and pipeline against reference SQL, injected test cases and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetfolio.llm import queries
from fleetfolio.sources.scratch import materialize
from fleetfolio.sources.tables import table_path
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    random_words,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_as_dict,
    write_input_file,
    collect_records,
)

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}
QUERIES_WITHOUT_SQL = [
    corpus_pipeline.run,
    queries.deduplicated_lines,
    queries.credential_report,
    queries.predicted_languages,
    queries.page_texts,
    queries.source_mix,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_same_rows(
        query(spark, small_data),
        connect_duckdb(small_data).sql(SQL_BY_QUERY[query]).to_arrow_table(),
    )


def test_empty_tables_return_empty_results(spark, tiny_data, tmp_path):
    for name in ("documents", "pages", "benchmark"):
        write_input_file(tmp_path, name, pq.read_table(table_path(tiny_data, name))[:0])
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, str(tmp_path)).collect(),
                [*QUERIES_WITHOUT_SQL, *SQL_BY_QUERY],
            )
        )


def test_each_stage_removes_only_its_target_documents(spark, tiny_data):
    rng = random.Random(11)

    def random_text():
        return " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(120))

    clean_texts = [random_text() for _ in range(8)]
    benchmark_text = pq.read_table(table_path(tiny_data, "benchmark"))["text"][
        0
    ].as_py()
    words = clean_texts[1].split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, 110, 10)
    )
    bad_texts = {
        20: None,
        21: "12 34",
        30: clean_texts[0],
        40: rewrapped,
        50: f"{random_text()} {benchmark_text} {random_text()}",
    }
    texts = (
        dict(enumerate(clean_texts))
        | {8: f"{random_text()}\n{clean_texts[2]}"}
        | bad_texts
    )
    rows = [
        (doc_id, text, "en" if doc_id else None, [None, "web"][doc_id % 2], None)
        for doc_id, text in texts.items()
    ]
    docs = documents(
        spark,
        [*rows, rows[3]],
        "doc_id long, text string, lang string, source string, n_chars long",
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        filter_stages, [{20, 21}, {30}, {40}, {50}], strict=True
    ):
        docs = materialize(stage(spark, docs, tiny_data), "stage")
        remaining_ids -= removed_ids
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    mixed_rows = collect_records(mix_stage(spark, docs, tiny_data))
    assert sum(len(row["text"].split()) for row in mixed_rows) == 9 * 120
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)
    assert_colliding_columns_preserved(mixed_rows)


def test_line_dedup_stage_removes_near_duplicate_lines(spark, tiny_data):
    rng, texts, expected = random.Random(12), {}, {}
    for doc_id, step in enumerate([5, 7, 10, 20]):
        # One word in every ``step`` is replaced, which gives similarities from 0.8 to 0.95.
        lines = [random_words(rng, step * count) for count in (1, 2, 3, 4, 8, 20)]
        near_duplicates = [
            [word if i % step else f"new{word}" for i, word in enumerate(line)]
            for line in lines
        ]
        texts[doc_id] = expected[doc_id] = "\n".join(map(" ".join, lines))
        texts[10 + doc_id] = "\n".join(map(" ".join, [lines[0], *near_duplicates]))
    result_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, texts.items()), tiny_data
    )
    assert collect_as_dict(result_df, "doc_id", "text") == expected
