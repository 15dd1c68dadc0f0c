"""Tests for physical plan properties that affect query scalability."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleetfolio.operators.documents.report_tables import with_test_summary
from fleetfolio.operators.relational import lookup_join
from fleetfolio.operators.search.chunking import chunk_documents
from fleetfolio.plans.documents import CERTIFICATE_JOB
from fleetfolio.queries.inputs import build_fleet_views
from fleetfolio.queries.registry import discover_queries
from fleetfolio.sources.tables import read_table, table_path
from fleetfolio.sources.warehouse import Warehouse
from tests.support import get_executed_plan

QUERIES = discover_queries()

# Disable broadcast joins and lower the AQE thresholds so a test-sized hot key counts as skewed.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, configure, how):
    configure(LARGE_INPUT_CONF)
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS payload"
    )
    lookup_df = spark.range(30_000).groupBy(F.col("id").alias("key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max(F.struct(*joined_df.columns)))

    plain_join_df = aggregate_by_key(facts_df.join(lookup_df, "key", how))
    lookup_join_df = aggregate_by_key(lookup_join(facts_df, lookup_df, ["key"], how))
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(lookup_join_df)
    assert sorted(lookup_join_df.collect()) == sorted(plain_join_df.collect())


def test_asset_model_handles_skew_in_every_join(spark, tiny_data, configure):
    configure(LARGE_INPUT_CONF)
    join_keys = ["asset_id", "facility_id", "manufacturer", "equipment_type"]
    views = build_fleet_views(spark, tiny_data)
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        *[f"IF(id % 3 = 0, 'hot', string(id)) AS {key}" for key in join_keys],
        "sha(string(id)) AS serial_number",
    )
    extra_rows = {
        "equipment_inventory": skewed_df,
        "facilities": skewed_df.select("facility_id").distinct(),
    }

    def read_skewed_feed(name):
        return (
            views.feed(name).unionByName(extra_rows[name], True)
            if name in extra_rows
            else views.feed(name)
        )

    assert (
        get_executed_plan(replace(views, feed=read_skewed_feed).asset_model()).count(
            "SortMergeJoin(skew=true)"
        )
        == 4
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("asset_counts", 2),
        ("pass_rate_by_type", 3),
        ("financial_metrics", 3),
        ("cost_by_facility", 3),
        ("risk_metrics", 4),
    ],
)
def test_metrics_scan_only_required_tables_and_run_in_jvm(
    spark, tiny_data, name, tables
):
    plan = get_executed_plan(QUERIES[name](spark, tiny_data))
    assert plan.count("FileScan") == tables
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(usage_metadata.dlt_pipeline_id," in get_executed_plan(
        QUERIES["usage_cost"](spark, tiny_data)
    )
    assert "EqualTo(facility_id,FAC-001)" in get_executed_plan(
        QUERIES["assets_at_facility"](spark, tiny_data)
    )
    assert "StringEndsWith(file_path,.pdf)" in get_executed_plan(
        QUERIES["parse_report_files"](spark, tiny_data)
    )
    assert "file_content" not in get_executed_plan(
        QUERIES["file_manifest"](spark, tiny_data)
    )
    assert "description" not in get_executed_plan(
        QUERIES["work_order_summary"](spark, tiny_data)
    )


def test_documents_with_enough_splits_are_read_and_chunked_without_shuffle(
    spark, tiny_data, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    read_table(spark, tiny_data, "report_files").repartition(parallelism).write.parquet(
        table_path(tmp_path, "report_files")
    )
    documents_df = with_test_summary(
        CERTIFICATE_JOB.read(read_table(spark, tmp_path, "report_files"))
    )
    plan = get_executed_plan(chunk_documents(documents_df, "model_number", "pass_rate"))
    # Strip HTML entities from the plan first, since some of their names contain "Arrow".
    assert not re.search("Exchange|Python|Arrow", re.sub(r"&\w+;", "", plan))


@pytest.mark.parametrize(
    "name", ["parse_failures", "test_result_summary", "chunk_reports", "embed_chunks"]
)
def test_document_json_is_parsed_once(spark, tiny_data, name):
    assert get_executed_plan(QUERIES[name](spark, tiny_data)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["equipment_metrics", "standalone_equipment_metrics", "metrics_rollup"]
)
def test_distinct_and_non_distinct_measures_share_materialized_source(
    spark, tiny_data, name
):
    assert not re.search(
        "Join|from_json", get_executed_plan(QUERIES[name](spark, tiny_data))
    )


def test_sync_report_does_not_recompute_index_diff(spark, tiny_data):
    assert "FullOuter" not in get_executed_plan(QUERIES["index_sync"](spark, tiny_data))


def test_refresh_builds_maintenance_view_from_materialized_asset_view(
    spark, tiny_data, monkeypatch
):
    published_tables = {}
    original_replace_all = Warehouse.replace_all

    def spy_replace_all(warehouse, tables):
        published_tables.update(tables)
        return original_replace_all(warehouse, tables)

    monkeypatch.setattr(Warehouse, "replace_all", spy_replace_all)
    QUERIES["equipment_refresh"](spark, tiny_data)
    assert (
        get_executed_plan(published_tables["maintenance_view"]).count("FileScan") == 2
    )
