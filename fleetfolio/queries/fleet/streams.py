"""Streaming queries that maintain fleet tables. Rerun with the same ``output`` to process only new files."""

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.queries.inputs import certificates
from fleetfolio.sources.tables import read_table, stream_table
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming import fleet


def work_order_summary_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update each asset's work order summary and maintenance cost."""
    orders = stream_table(spark, data_dir, "work_orders")
    return fleet.build_work_order_summaries(
        Warehouse.at(spark, output), orders
    ).refresh()


def work_order_upsert_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each work order, handling duplicate and out-of-order records."""
    orders = stream_table(spark, data_dir, "work_orders")
    return fleet.build_current_work_orders(
        Warehouse.at(spark, output), orders
    ).refresh()


def current_certificate_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each product line's governing certificate from new model responses."""
    responses = stream_table(spark, data_dir, "extraction_replies")
    return fleet.build_governing_certificates(
        Warehouse.at(spark, output), responses
    ).refresh()


def high_risk_alert_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit one alert per incoming open work order for a conditionally certified asset."""
    orders = stream_table(spark, data_dir, "work_orders")
    inventory = read_table(spark, data_dir, "equipment_inventory")
    certificates_df = certificates(spark, data_dir)
    return fleet.build_high_risk_alerts(
        Warehouse.at(spark, output), orders, inventory, certificates_df
    ).refresh()


def weekly_maintenance_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate work orders, emergencies and downtime by event-time week and facility, including late data."""
    orders = stream_table(spark, data_dir, "work_orders")
    inventory = read_table(spark, data_dir, "equipment_inventory")
    return fleet.build_weekly_maintenance(
        Warehouse.at(spark, output), orders, inventory
    ).refresh()
