"""Test that streams and refresh jobs give the same results for any input batching and recover from failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetfolio.functions.models import python_text_model
from fleetfolio.operators.documents.extraction import ModelExtractor
from fleetfolio.operators.search.chunking import (
    CHUNK_PRECEDENCE,
    get_valid_chunks,
    explode_prepared_entries,
)
from fleetfolio.operators.search.vector_index import get_or_create_index
from fleetfolio.plans.documents import CERTIFICATE_JOB
from fleetfolio.plans.search import refresh_index
from fleetfolio.queries.registry import discover_queries
from fleetfolio.sources.files import FileFolder, PackedFiles
from fleetfolio.sources.keyed_table import KeyedTable
from fleetfolio.sources.schemas import FEEDS, SCHEMAS
from fleetfolio.sources.tables import read_table, stream_table, table_path
from fleetfolio.streaming.documents import append_chunks
from fleetfolio.streaming.fleet import build_high_risk_alerts, build_weekly_maintenance
from fleetfolio.streaming.ingest import ingest_feed, ingest_files
from fleetfolio.streaming.upserts import upsert_stream_to_index
from tests.support import (
    assert_same_rows,
    certificates,
    make_counting_embedder,
    make_cover_table,
    get_executed_plan,
    make_failing_embedder,
    collect_as_dict,
    write_input_file,
    make_html_page,
    make_prepared_document,
    collect_records,
    run_reference_sql,
)

QUERIES = discover_queries()
STREAMED_TABLES = {
    "current_certificate_stream": ["extraction_replies"],
    "equipment_refresh": ["report_files", *FEEDS],
    "high_risk_alert_stream": ["work_orders"],
    "index_stream_sync": ["prepared_documents"],
    "ingest_operational_feeds": FEEDS,
    "report_contents": ["parsed_reports"],
    "search_chunks": ["prepared_documents"],
    "search_index_refresh": ["library_files"],
    "weekly_maintenance_stream": ["work_orders"],
    "work_order_summary_stream": ["work_orders"],
    "work_order_upsert_stream": ["work_orders"],
}


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Simulate each stream stopping after writing its last batch but before committing it to the checkpoint."""
    commit_dirs = list(output_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        for entry in commit_dir.iterdir():
            if entry.name.strip(".").split(".")[0] == str(last_batch_id):
                entry.unlink()


def stop_when(query, condition) -> None:
    deadline = time.monotonic() + 120
    try:
        while not condition() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()


def run_in_deliveries(spark, name: str, source: str, folder: Path):
    """Run the query on input split into three random batches, replay the last one and return the result."""
    landing_dir = folder / "landing"
    output_dir = folder / "output"
    tables = {table: pq.read_table(table_path(source, table)) for table in SCHEMAS}
    for table in tables.keys() - STREAMED_TABLES[name]:
        write_input_file(landing_dir, table, tables[table])
    for batch_id in range(3):
        for table in STREAMED_TABLES[name]:
            row_batch_ids = np.random.default_rng(5).integers(
                3, size=tables[table].num_rows
            )
            write_input_file(
                landing_dir, table, tables[table].filter(row_batch_ids == batch_id)
            )
        QUERIES[name](spark, landing_dir, output=output_dir)
    delete_last_checkpoint_commits(output_dir)
    return QUERIES[name](spark, landing_dir, output=output_dir)


@pytest.fixture(scope="module")
def delivered(spark, small_data, tmp_path_factory):
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_in_deliveries,
                spark,
                name,
                small_data,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_with_replay_match_single_batch_result(
    delivered, small_data, name
):
    assert_same_rows(delivered[name].result(), run_reference_sql(name, small_data))


@pytest.mark.parametrize("name", ["work_order_upsert_stream", "high_risk_alert_stream"])
def test_redelivering_full_feed_is_idempotent(spark, tiny_data, tmp_path, name):
    for table in ("work_orders", "equipment_inventory", "extraction_replies"):
        write_input_file(tmp_path, table, pq.read_table(table_path(tiny_data, table)))
    first_result = QUERIES[name](spark, tmp_path, output=tmp_path / "output").toArrow()
    write_input_file(
        tmp_path, "work_orders", pq.read_table(table_path(tiny_data, "work_orders"))
    )
    assert first_result.num_rows > 0
    assert_same_rows(
        QUERIES[name](spark, tmp_path, output=tmp_path / "output"), first_result
    )


def test_files_are_ingested_once_regardless_of_modification_time(warehouse, tmp_path):
    folder = tmp_path / "landing" / "2026 Q1"
    folder.mkdir(parents=True)
    source = FileFolder(str(folder.parent))
    for name in ("a %20+.pdf", "b.PDF", "c.pdf.tmp"):
        (folder / name).write_bytes(b"first")
    ingest_files(warehouse, source)
    (folder / "a %20+.pdf").write_bytes(b"rewritten")
    (folder / "old.pdf").write_bytes(b"late")
    os.utime(folder / "old.pdf", (1e6, 1e6))
    raw_df = (
        ingest_files(warehouse, source)
        .read()
        .filter("_ingested_at IS NOT NULL AND _source_file IS NOT NULL")
    )
    expected = {
        f"file:{folder}/a %20+.pdf": b"first",
        f"file:{folder}/old.pdf": b"late",
    }
    assert collect_as_dict(raw_df, "file_path", "file_content") == expected


def test_empty_and_hidden_files_are_ingested_once(warehouse, tmp_path):
    folder = tmp_path / "in é %"
    contents = {
        "a.pdf": b"a",
        "empty.pdf": b"",
        "_draft.pdf": b"d",
        ".hid.pdf": b"h",
        "_old/b.pdf": b"b",
        "_k=v/c.pdf": b"c",
    }
    for name, content in (contents | {"_other.txt": b"x"}).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    for _ in range(2):
        raw_df = ingest_files(warehouse, FileFolder(str(folder))).read().dropna()
        assert collect_as_dict(raw_df, "file_path", "file_content") == {
            f"file:{folder}/{name}": data for name, data in contents.items()
        }


def test_schema_is_inferred_for_unknown_feed(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "meters"))
    raw_df = ingest_feed(warehouse, "meters", str(tmp_path / "meters")).read()
    assert (raw_df.columns, raw_df.count()) == (
        ["id", "_ingested_at", "_source_file"],
        3,
    )


def test_document_job_resumes_and_prompts_model_once_per_file(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landing"
    folder.mkdir()
    source = FileFolder(str(folder))
    prompt_count = spark.sparkContext.accumulator(0)

    def fake_model(prompts):
        prompt_count.add(len(prompts))
        return ['{"model_number": "M"}'] * len(prompts)

    job = replace(
        CERTIFICATE_JOB, extractor=ModelExtractor(python_text_model(lambda: fake_model))
    )
    assert {df.count() for df in job.refresh(warehouse, source).values()} == {0}

    (folder / "a.pdf").write_text(
        make_html_page(make_cover_table({}), "<figure>F</figure>")
    )
    (folder / "cut.pdf").write_text("<html>")
    failing_extractor = ModelExtractor(
        lambda _: F.raise_error("model is down").cast("string")
    )
    with pytest.raises(PySparkException, match="model is down"):
        replace(job, extractor=failing_extractor).refresh(warehouse, source)
    job.refresh(warehouse, source)
    (folder / "b.pdf").write_text(make_html_page())
    stored_tables = job.refresh(warehouse, source)
    row_counts = {name: df.count() for name, df in stored_tables.items()}
    assert row_counts == {
        "raw_reports": 3,
        "readable_reports": 2,
        "catalog": 2,
        "tables": 1,
        "figures": 1,
    }
    assert collect_records(stored_tables["figures"])[0]["model_number"] == "M"
    assert prompt_count.value == 2


def test_search_job_resumes_and_embeds_each_chunk_once(spark, warehouse, tmp_path):
    folder = tmp_path / "library"
    folder.mkdir()
    library = FileFolder(str(folder))
    (folder / "a.pdf").write_text(make_html_page(f"<p>{'word ' * 300}</p>"))
    (folder / "cut.pdf").write_text("<html>")
    with pytest.raises(PySparkException):
        refresh_index(warehouse, library, make_failing_embedder())
    embedder, embedded_count = make_counting_embedder(spark)
    refresh_index(warehouse, library, embedder)
    (folder / "b.pdf").write_text(make_html_page("<p>more</p>"))
    for _ in range(2):
        assert (
            refresh_index(warehouse, library, embedder).read().count()
            == embedded_count.value
            == 3
        )
    for name in ("raw_library", "parsed_library", "search_chunks"):
        assert list(Path(warehouse.path(name)).glob("_ingest_date=*"))
        assert spark.read.parquet(warehouse.path(name)).count() == 3


def test_search_index_is_read_without_join_until_path_is_reingested(
    warehouse, tmp_path
):
    def write_file_and_refresh(path, day, text):
        file_metadata = {
            "file_path": path,
            "file_modified_at": datetime(2026, 1, day, tzinfo=UTC),
        }
        write_input_file(
            tmp_path,
            "library_files",
            [{**file_metadata, "file_content": make_html_page(f"<p>{text}</p>")}],
        )
        return refresh_index(
            warehouse, PackedFiles(table_path(tmp_path, "library_files"))
        ).read()

    write_file_and_refresh("a.pdf", 1, "first")
    assert "Join" not in get_executed_plan(write_file_and_refresh("b.pdf", 1, "other"))
    assert collect_as_dict(
        write_file_and_refresh("a.pdf", 2, "again"), "source_uri", "chunk_to_embed"
    ) == {"a.pdf": "again", "b.pdf": "other"}


def test_dropped_chunks_are_counted_by_rule(spark, warehouse, tmp_path):
    write_input_file(
        tmp_path,
        "prepared_documents",
        [make_prepared_document("a", 1, ("good", " "), (None, "x"), (None, None))],
    )
    chunks_table = append_chunks(
        warehouse,
        explode_prepared_entries(stream_table(spark, tmp_path, "prepared_documents")),
    )
    assert chunks_table.observed == {
        "chunk_id_not_null": 2,
        "chunk_to_embed_not_empty": 1,
        "all": 2,
    }
    assert chunks_table.read().count() == 1


def test_continuous_index_sync_ingests_new_files_and_ignores_stale_versions(
    spark, warehouse, tmp_path
):
    write_input_file(
        tmp_path, "prepared_documents", [make_prepared_document("a", 2, ("c", "new"))]
    )
    chunks_df = get_valid_chunks(stream_table(spark, tmp_path, "prepared_documents"))
    index = get_or_create_index(warehouse, "chunks", chunks_df)
    with pytest.raises(ValueError, match="hourly"):
        upsert_stream_to_index(index, chunks_df, CHUNK_PRECEDENCE, "hourly")
    assert (
        upsert_stream_to_index(index, chunks_df, CHUNK_PRECEDENCE, "triggered") is None
    )
    query = upsert_stream_to_index(
        index, chunks_df, CHUNK_PRECEDENCE, "Continuous", interval="200 milliseconds"
    )
    write_input_file(
        tmp_path,
        "prepared_documents",
        [make_prepared_document("a", 1, ("c", "old"), ("d", "old"))],
    )
    stop_when(query, lambda: index.read().count() == 2)
    assert collect_as_dict(index.read(), "chunk_id", "chunk_to_embed") == {
        "c": "new",
        "d": "old",
    }


def test_running_alert_stream_processes_new_work_order(spark, warehouse, tmp_path):
    product_line = {"manufacturer": "Acme", "equipment_type": "Pump"}
    write_input_file(tmp_path, "work_orders", [])
    write_input_file(
        tmp_path, "equipment_inventory", [{"asset_id": "A", **product_line}]
    )
    certificates_df = certificates(
        spark,
        [
            {
                **product_line,
                "certification_status": "CONDITIONAL",
                "certification_id": "C",
            }
        ],
    )
    inventory_df = read_table(spark, tmp_path, "equipment_inventory")
    alerts = build_high_risk_alerts(
        warehouse,
        stream_table(spark, tmp_path, "work_orders"),
        inventory_df,
        certificates_df,
    )
    query = alerts.follow("200 milliseconds")
    write_input_file(
        tmp_path,
        "work_orders",
        [{"work_order_id": "W", "asset_id": "A", "status": "Open"}] * 2,
    )
    stop_when(query, lambda: alerts.read().count() > 0)
    assert collect_as_dict(alerts.read(), "work_order_id", "certification_id") == {
        "W": "C"
    }


def test_asset_lookup_is_reused_across_micro_batches(
    spark, warehouse, tiny_data, monkeypatch
):
    inventory_df = read_table(spark, tiny_data, "equipment_inventory")
    weekly_maintenance = build_weekly_maintenance(
        warehouse, stream_table(spark, tiny_data, "work_orders"), inventory_df
    )
    batch_df = spark.createDataFrame(
        [("AST-000000001", None, 1, 0, 0)], weekly_maintenance.stream.schema
    )
    created_table_keys = []
    original_create = KeyedTable.create

    def spy_create(keyed_table, df, keys):
        created_table_keys.append(keys)
        return original_create(keyed_table, df, keys)

    monkeypatch.setattr(KeyedTable, "create", spy_create)
    for batch_id in range(2):
        weekly_maintenance.write(batch_df, batch_id)
    assert created_table_keys == [["asset_id"]]
    assert [row.work_orders for row in weekly_maintenance.read().collect()] == [2]
