"""Tests for file sources, warehouse tables, keyed tables and vector indexes."""

from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import pairwise
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetfolio.operators.search.embedding import HASHING_EMBEDDER, with_embedding
from fleetfolio.operators.search.vector_index import (
    IndexSpec,
    drop_index,
    get_index,
    get_or_create_index,
)
from fleetfolio.plans.snapshots import export_feeds, count_stored_table_rows
from fleetfolio.queries.inputs import read_archived_reports
from fleetfolio.queries.reports.archive import write_clustered_reports
from fleetfolio.session import get_checkpoint_dir
from fleetfolio.sources.files import FileFolder, filter_files_by_glob
from fleetfolio.sources.keyed_table import MAX_FOLDERS, KeyedTable, TableNotFound
from fleetfolio.sources.scratch import ScratchSpace
from fleetfolio.sources.tables import table_path
from fleetfolio.streaming.ingest import ingest_feed
from tests.support import (
    assert_same_rows,
    make_counting_embedder,
    get_executed_plan,
    make_failing_embedder,
    make_files_df,
    collect_as_dict,
    write_input_file,
    collect_records,
    table,
)


def chunks(spark, *rows):
    return spark.createDataFrame(
        list(rows), "chunk_id string, chunk_to_embed string, version int"
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*.pdf", {"a.pdf", "x/b (1)+.pdf"}),
        ("*.doc", {"c.doc"}),
        ("?.{PDF,doc*}", {"b.PDF", "c.doc", "d.docx"}),
        ("[!a]*.pdf", {"x/b (1)+.pdf"}),
        ("b (1)+.pdf", {"x/b (1)+.pdf"}),
    ],
)
def test_glob_filter_matches_file_names(spark, pattern, expected):
    paths = [
        "a.pdf",
        "b.PDF",
        "c.doc",
        "d.docx",
        "e.pdf.tmp",
        "x.pdf/f",
        "x/b (1)+.pdf",
    ]
    matched_df = filter_files_by_glob(
        make_files_df(spark, dict.fromkeys(paths, "")), pattern
    )
    assert {row.file_path for row in matched_df.collect()} == expected


def test_manifest_unescapes_names_and_includes_empty_and_hidden_files(spark, tmp_path):
    (tmp_path / "sub folder").mkdir()
    sizes = {"a %20+.pdf": 3, "empty +%.doc": 0, "_draft.pdf": 2, ".hidden.pdf": 1}
    for name, size in sizes.items():
        (tmp_path / "sub folder" / name).write_bytes(b"x" * size)
    assert (
        collect_as_dict(
            FileFolder(str(tmp_path)).manifest(spark).dropna(),
            "file_name",
            "file_size_bytes",
        )
        == sizes
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("name", ["", "..", "a/b", "_progress"])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.path(name)


def test_replace_does_not_overwrite_unmanaged_directory(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path("work_orders"))
    with pytest.raises(FileExistsError):
        warehouse.replace("work_orders", spark.range(1))
    assert warehouse.read("work_orders").count() == 3


def test_failed_replace_preserves_published_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers", spark.range(3).selectExpr("long(raise_error('broken')) AS id")
        )
    assert warehouse.read("numbers").count() == 3


def test_row_counts_use_parquet_footers_of_committed_files(spark, warehouse, tmp_path):
    orders = [{"work_order_id": "W"}, {"work_order_id": "W"}, {}]
    write_input_file(tmp_path, "facilities", [])
    Path(table_path(tmp_path, "manufacturer_contracts")).mkdir()
    feeds = ("work_orders", "facilities", "manufacturer_contracts")
    for run in (1, 2):
        write_input_file(tmp_path, "work_orders", orders)
        stored_tables = {
            name: ingest_feed(warehouse, name, table_path(tmp_path, name)).read()
            for name in feeds
        }
        stored_tables |= warehouse.replace_all(
            {"copy": stored_tables["work_orders"], "nothing": spark.range(0)}
        )
        # Simulate an interrupted run by adding an uncommitted data file.
        part_file = next(Path(warehouse.path("work_orders")).glob("part-*"))
        part_file.with_name(f"stopped-{run}.parquet").write_bytes(
            part_file.read_bytes()
        )
        original_conf = spark.conf.getAll
        row_counts_df = count_stored_table_rows(warehouse, stored_tables, "table")
        expected = dict.fromkeys(stored_tables, 0) | {
            "work_orders": 3 * run,
            "copy": 3 * run,
        }
        assert collect_as_dict(row_counts_df, "table", "row_count") == expected
        plan = get_executed_plan(row_counts_df)
        assert (
            "FileScan" not in plan
            and plan.count("PushedAggregation: [COUNT(*)]")
            == plan.count("BatchScan")
            > 0
        )
        assert (
            row_counts_df.sparkSession is spark and spark.conf.getAll == original_conf
        )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark, "numbers") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert not scratch.exists()


def test_point_lookup_scans_small_fraction_of_keyed_table(spark, warehouse, configure):
    keyed_table = KeyedTable(warehouse, "numbers")
    keyed_table.create(
        spark.range(1_000_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    pruned_df = keyed_table.read_near(spark.sql("SELECT 77 AS key"))
    assert (77, 77) in map(tuple, pruned_df.collect())
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_export_casts_iso_strings_and_overwrites_previous_snapshot(spark, warehouse):
    orders_df = table(spark, "work_orders", [{"work_order_id": "W"}] * 2)
    export_feeds(warehouse, {"work_orders": orders_df})
    iso_strings = {
        "created_at": "2026-01-02T03:04:05Z",
        "scheduled_date": "2026-02-03",
        "completed_date": None,
    }
    string_dates_df = orders_df.withColumns(
        {name: F.lit(text).cast("string") for name, text in iso_strings.items()}
    )
    export_feeds(warehouse, {"work_orders": string_dates_df})
    snapshot_df = spark.read.parquet(warehouse.path("work_orders"))
    assert snapshot_df.dtypes == orders_df.dtypes
    expected = dict(
        zip(
            iso_strings,
            [datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC), date(2026, 2, 3), None],
        )
    )
    assert collect_records(snapshot_df.select(*iso_strings)) == [expected] * 2


def test_clustered_files_have_disjoint_file_name_ranges(spark, small_data):
    clustered_df = write_clustered_reports(spark, small_data)
    expected_df = read_archived_reports(spark, small_data).withColumn(
        "text_length", F.length("document_text")
    )
    assert_same_rows(
        clustered_df.drop("data_file"),
        expected_df.select("file_path", "file_name", "text_length"),
    )
    file_name = F.coalesce("file_name", F.lit(""))
    ranges = sorted(
        row[1:]
        for row in clustered_df.groupBy("data_file")
        .agg(F.min(file_name), F.max(file_name))
        .collect()
    )
    assert len(ranges) > 1
    assert all(previous[1] < current[0] for previous, current in pairwise(ranges))


@pytest.mark.parametrize("initial_rows", [0, 20_000])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, warehouse, initial_rows
):
    keyed_table = KeyedTable(warehouse, "numbers")
    keyed_table.create(
        spark.range(initial_rows).selectExpr("id AS key", "id AS value"), ["key"]
    )
    base_folder = keyed_table.describe()["folders"][0]
    expected = {key: key for key in range(initial_rows)}
    rng = Random(1)
    for step in range(MAX_FOLDERS + 3):
        changes = [
            (key, -step, rng.random() < 0.3)
            for key in rng.sample([None, *range(12)], 4)
        ]
        keyed_table.upsert(
            spark.createDataFrame(
                changes, "key long, value long, _deleted boolean"
            ).coalesce(1)
        )
        for key, value, deleted in changes:
            expected.pop(key, None) if deleted else expected.update({key: value})
        assert collect_as_dict(keyed_table.read(), "key", "value") == expected
    folders = keyed_table.describe()["folders"]
    assert len(folders) <= MAX_FOLDERS
    assert (folders[0] == base_folder) == (initial_rows > 0)


def test_index_lifecycle(spark, warehouse):
    with pytest.raises(TableNotFound):
        get_index(warehouse, "notes_vs_index")
    drop_index(warehouse, "notes_vs_index")
    get_or_create_index(warehouse, "notes", chunks(spark, ("a", "x", 1)))
    existing_index = get_or_create_index(
        warehouse, "notes", chunks(spark, ("b", "y", 1))
    )
    assert collect_as_dict(existing_index.read(), "chunk_id", "version") == {"a": 1}
    assert get_index(warehouse, "notes_vs_index").spec == IndexSpec(
        "notes", "chunk_id", "chunk_to_embed", HASHING_EMBEDDER.name, 256
    )

    paths_before_drop = set(Path(warehouse.root).rglob("*"))
    drop_index(warehouse, "notes_vs_index")
    assert paths_before_drop <= set(Path(warehouse.root).rglob("*"))
    with pytest.raises(TableNotFound):
        get_index(warehouse, "notes_vs_index")
    rebuilt_index = get_or_create_index(
        warehouse, "notes", chunks(spark, ("b", "y", 2))
    )
    assert collect_as_dict(rebuilt_index.read(), "chunk_id", "version") == {"b": 2}


def test_sync_embeds_only_new_or_changed_text_and_recovers_from_failure(
    spark, warehouse
):
    old_df = chunks(
        spark,
        ("same", "a", 1),
        ("touched", "b", 1),
        ("changed", "c", 1),
        ("removed", "d", 1),
    )
    new_df = chunks(
        spark,
        ("same", "a", 1),
        ("touched", "b", 2),
        ("changed", "C", 2),
        ("added", "e", 2),
    )
    index = get_or_create_index(warehouse, "notes", old_df)
    with pytest.raises(PySparkException):
        replace(index, embedder=make_failing_embedder()).sync(new_df)
    assert_same_rows(index.read(), with_embedding(old_df))

    embedder, embedded_count = make_counting_embedder(spark)
    for _ in range(2):
        replace(index, embedder=embedder).sync(new_df)
        assert_same_rows(index.read(), with_embedding(new_df))
        assert embedded_count.value == 2


def test_new_chunks_are_written_and_read_without_join_across_compaction(
    spark, warehouse, monkeypatch
):
    initial_df = spark.range(2_000).selectExpr(
        "string(id) AS chunk_id", "sha(string(id)) AS chunk_to_embed", "1 AS version"
    )
    index = get_or_create_index(warehouse, "notes", initial_df)
    plans, original_upsert = [], KeyedTable.upsert

    def spy_upsert(keyed_table, df, *args):
        plans.append(get_executed_plan(df))
        original_upsert(keyed_table, df, *args)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    new_rows = [(f"new {step}", f"text {step}", 1) for step in range(MAX_FOLDERS)]
    for row in new_rows:
        index.upsert(chunks(spark, row), ["version"], expect_new=True)
        assert "Exchange" not in get_executed_plan(index.read().select("chunk_id"))
    assert len(plans) == len(new_rows) and "Join" not in "".join(plans)
    assert len(index.table.describe()["folders"]) == 2
    assert_same_rows(
        index.read(), with_embedding(initial_df.union(chunks(spark, *new_rows)))
    )


@pytest.mark.parametrize("expect_new", [False, True])
def test_upsert_keeps_one_row_for_null_duplicate_and_reinserted_keys(
    spark, warehouse, expect_new
):
    embedder, embedded_count = make_counting_embedder(spark)
    stream_df = (
        spark.readStream.format("rate")
        .load()
        .selectExpr("'' AS chunk_id", "'' AS chunk_to_embed", "1 AS version")
    )
    index = get_or_create_index(warehouse, "notes", stream_df, embedder=embedder)

    def upsert_and_verify(rows, expected):
        index.upsert(chunks(spark, *rows), ["version"], expect_new=expect_new)
        assert_same_rows(index.read(), with_embedding(chunks(spark, *expected)))

    initial_rows = [("a", "x", 2), (None, "y", 2)]
    rows_without_text = [("b", None, 1), ("c", "", 1)]
    upsert_and_verify([*initial_rows, *initial_rows, ("a", "older", 1)], initial_rows)
    upsert_and_verify([], initial_rows)
    upsert_and_verify(rows_without_text, initial_rows + rows_without_text)
    # A null key never matches a stored row, so the latest write is kept regardless of version.
    upsert_and_verify(
        [(None, "z", 1)], [("a", "x", 2), (None, "z", 1), *rows_without_text]
    )
    count_before = embedded_count.value
    changed_rows = [("b", "filled", 2), ("c", "", 2), ("d", "new", 1)]
    upsert_and_verify(
        [("a", "late", 1), *changed_rows],
        [("a", "x", 2), (None, "z", 1), *changed_rows],
    )
    assert embedded_count.value - count_before == 2
    index.table.upsert(
        index.read().filter("chunk_id = 'a'").withColumn("_deleted", F.lit(True))
    )
    upsert_and_verify(
        [("a", "back", 1)], [("a", "back", 1), (None, "z", 1), *changed_rows]
    )


def test_index_rejects_mismatched_embedding_model(spark, warehouse):
    chunks_df = chunks(spark, ("a", "x", 1))
    get_or_create_index(warehouse, "notes", chunks_df)
    with pytest.raises(ValueError, match="other"):
        get_index(
            warehouse, "notes_vs_index", replace(HASHING_EMBEDDER, name="other")
        ).sync(chunks_df)
