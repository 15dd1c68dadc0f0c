"""Queries for the asset and maintenance views, and the job that publishes them from landed files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.fleet import maintenance
from fleetfolio.operators.fleet.assets import compute_contract_statuses
from fleetfolio.plans.equipment import refresh_equipment
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.queries.inputs import (
    get_feed_paths,
    build_fleet_views,
    get_packed_files,
)
from fleetfolio.sources.tables import read_table
from fleetfolio.sources.warehouse import Warehouse


def equipment_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the full equipment pipeline on the landed data and return the materialized maintenance view."""
    reports = get_packed_files(data_dir, "report_files")
    return refresh_equipment(
        Warehouse.at(spark, output), reports, get_feed_paths(data_dir), as_of
    )["maintenance_view"]


def equipment_360(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write every asset with its facility, deadlines and all matching certificates and contracts."""
    return Warehouse.at(spark, output).replace(
        "asset_view", build_fleet_views(spark, data_dir, as_of).asset_view()
    )


def work_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize work order counts, hours, parts, downtime and dates per asset."""
    return maintenance.work_order_summary(read_table(spark, data_dir, "work_orders"))


def maintenance_insights(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write the maintenance history, cost and risk level for each row of the asset view."""
    views = build_fleet_views(spark, data_dir, as_of)
    return Warehouse.at(spark, output).replace(
        "maintenance_view", views.maintenance_view(views.asset_view())
    )


def asset_model(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Combine both views with one certificate and contract per asset, so sums do not double-count."""
    return build_fleet_views(spark, data_dir, as_of).asset_model()


def contract_status_refresh(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Recompute each supplier contract's status and flag stale exported statuses."""
    return compute_contract_statuses(
        read_table(spark, data_dir, "manufacturer_contracts"), as_of
    )
