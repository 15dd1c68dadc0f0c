"""Fleet tables updated incrementally from new work orders and model responses.

Rows can arrive months late and must still be counted, so no watermark could safely evict streaming state.
These jobs are therefore stateless: each aggregates its micro-batch and merges the result into a keyed table.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import exact
from fleetfolio.functions.dates import utc_week_start
from fleetfolio.functions.status import CONDITIONAL
from fleetfolio.operators.documents.extraction import decode_responses
from fleetfolio.operators.fleet import maintenance
from fleetfolio.operators.fleet.assets import CERTIFICATE_ORDER, PRODUCT_LINE_KEY
from fleetfolio.operators.relational import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from fleetfolio.sources.keyed_table import KeyedTable
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.upserts import LiveTable

Transform = Callable[[DataFrame], DataFrame]


def build_work_order_summaries(
    warehouse: Warehouse, work_orders_df: DataFrame
) -> LiveTable:
    """Build a live table of work order summaries and costs per asset, stored as unrounded partial aggregates."""

    def finalize(partials_df: DataFrame) -> DataFrame:
        return maintenance.with_maintenance_cost(
            maintenance.finalize_aggregates(partials_df)
        )

    table = KeyedTable(warehouse, "work_order_tallies")
    return _build_incremental_aggregate(
        table,
        ["asset_id"],
        maintenance.to_partial_aggregates(work_orders_df),
        maintenance.combine_tallies,
        finalize,
    )


def build_current_work_orders(
    warehouse: Warehouse, work_orders_df: DataFrame
) -> LiveTable:
    """Build a live table of deduplicated work orders, keeping the most advanced status received for each."""
    table = KeyedTable(warehouse, "current_work_orders")
    return _build_incremental_aggregate(
        table, ["work_order_id"], work_orders_df, maintenance.current_orders
    )


def build_governing_certificates(
    warehouse: Warehouse, responses_df: DataFrame
) -> LiveTable:
    """Build a live table with the governing certificate and report counts for each product line."""
    count_cols = ["reports", "conditional_reports"]

    def combine(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in count_cols]
        return df.groupBy(*PRODUCT_LINE_KEY).agg(
            F.max("governing").alias("governing"), *sum_exprs
        )

    def finalize(df: DataFrame) -> DataFrame:
        output_fields = [
            "certification_id",
            "certification_status",
            "model_number",
            "file_path",
        ]
        return df.select(
            *PRODUCT_LINE_KEY,
            *[f"governing.{name}" for name in output_fields],
            *count_cols,
        )

    certificates_df = decode_responses(responses_df).dropna(
        subset=list(PRODUCT_LINE_KEY)
    )
    partials_df = certificates_df.select(
        *PRODUCT_LINE_KEY,
        F.struct(*CERTIFICATE_ORDER, "certification_status", "model_number").alias(
            "governing"
        ),
        F.lit(1).alias("reports"),
        F.col("certification_status")
        .eqNullSafe(CONDITIONAL)
        .cast("int")
        .alias("conditional_reports"),
    )
    return _build_incremental_aggregate(
        KeyedTable(warehouse, "governing_certificates"),
        PRODUCT_LINE_KEY,
        partials_df,
        combine,
        finalize,
    )


def build_weekly_maintenance(
    warehouse: Warehouse, work_orders_df: DataFrame, inventory_df: DataFrame
) -> LiveTable:
    """Aggregate orders, emergencies and downtime by week and facility. Late orders update their creation week."""
    keys = ["week_start", "facility_id"]
    count_cols = ["work_orders", "emergency_repairs"]
    sum_exprs = [F.sum(name).alias(name) for name in [*count_cols, "downtime"]]
    with_facility = _build_asset_lookup(
        inventory_df.groupBy("asset_id").agg(F.min("facility_id").alias("facility_id")),
        "left",
    )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*sum_exprs)

    def aggregate_by_facility(df: DataFrame) -> DataFrame:
        return combine(
            with_facility(df.groupBy("asset_id", "week_start").agg(*sum_exprs))
        )

    def finalize(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *keys,
            *count_cols,
            f"{exact.from_hundredths('downtime', 1)} AS downtime_hours",
        )

    partials_df = work_orders_df.withColumn(
        "week_start", utc_week_start("created_at")
    ).selectExpr(
        "asset_id",
        "week_start",
        "1 AS work_orders",
        f"IF({maintenance.IS_EMERGENCY}, 1, 0) AS emergency_repairs",
        f"COALESCE({exact.to_hundredths('downtime_hours')}, 0) AS downtime",
    )
    return _build_incremental_aggregate(
        KeyedTable(warehouse, "weekly_maintenance"),
        keys,
        partials_df,
        combine,
        finalize,
        aggregate_by_facility,
    )


def build_high_risk_alerts(
    warehouse: Warehouse,
    work_orders_df: DataFrame,
    inventory_df: DataFrame,
    certificates_df: DataFrame,
) -> LiveTable:
    """Build an append-only live table with one alert per open order on an asset with a conditional certificate."""
    table = KeyedTable(warehouse, "high_risk_alerts")
    keys = ["work_order_id", "asset_id"]
    max_cert_id = F.max("certification_id").alias("certification_id")
    product_lines_df = (
        certificates_df.filter(F.col("certification_status") == CONDITIONAL)
        .groupBy(*PRODUCT_LINE_KEY)
        .agg(max_cert_id)
    )
    assets_df = (
        lookup_join(inventory_df, product_lines_df, PRODUCT_LINE_KEY, "inner")
        .groupBy("asset_id")
        .agg(max_cert_id)
    )
    with_certificate = _build_asset_lookup(assets_df, "inner")

    def build_alerts(orders_df: DataFrame) -> DataFrame:
        return with_certificate(orders_df).select(*keys, "certification_id")

    def append_new_alerts(orders_df: DataFrame, batch_id: int) -> None:
        incoming_df = orders_df.distinct()
        existing_alerts_df = null_safe_semi_join(
            table.read_near(incoming_df), incoming_df, keys
        )
        table.upsert(
            build_alerts(null_safe_anti_join(incoming_df, existing_alerts_df, keys)),
            batch_id,
        )

    open_orders_df = work_orders_df.filter(maintenance.IS_OPEN).select(*keys)
    return LiveTable(
        table.create_if_missing(build_alerts(open_orders_df).schema, keys),
        open_orders_df,
        append_new_alerts,
    )


def _build_asset_lookup(assets_df: DataFrame, how: str) -> Transform:
    """Return a transform that joins its input to ``assets_df``, which has one row per asset.

    The lookup table is materialized once per run, and each micro-batch reads only the part it needs.
    """

    @cache
    def get_lookup_table() -> KeyedTable:
        lookup_table = KeyedTable(Warehouse.at(assets_df.sparkSession), "asset_lookup")
        lookup_table.create(assets_df, ["asset_id"])
        return lookup_table

    # The streaming DataFrame is joined only to derive the output schema.
    return lambda df: lookup_join(
        df,
        assets_df if df.isStreaming else get_lookup_table().read_near(df),
        ["asset_id"],
        how,
    )


def _build_incremental_aggregate(
    table: KeyedTable,
    keys: Sequence[str],
    stream_df: DataFrame,
    combine: Transform,
    finalize: Transform | None = None,
    reduce_batch: Transform | None = None,
) -> LiveTable:
    """Build a live table that reduces each micro-batch to one row per key and merges it with the stored row.

    ``combine`` performs the merge and is also the default for ``reduce_batch``.
    """
    reduce_batch = reduce_batch or combine
    table.create_if_missing(reduce_batch(stream_df).schema, keys)
    return LiveTable(
        table,
        stream_df,
        lambda df, batch_id: table.merge(reduce_batch(df), combine, batch_id),
        finalize,
    )
