"""Queries that evaluate complete metric models, or individual measure groups at dashboard grain."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.fleet import measures, studies
from fleetfolio.operators.fleet.measures import ASSET_VIEW_METRICS, EQUIPMENT_METRICS
from fleetfolio.operators.fleet.views import FleetViews
from fleetfolio.operators.metrics import Field, MetricModel
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.queries.inputs import build_fleet_views
from fleetfolio.sources.tables import read_table
from fleetfolio.sources.warehouse import Warehouse

DRILL_PATH = ("region", "facility_name", "equipment_type")
DRILL_MEASURES = (
    "total_assets",
    "certification_pass_rate",
    "total_contract_value_usd",
    "distinct_manufacturers",
    "total_maintenance_cost_usd",
    "high_risk_assets",
)


def equipment_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the full metric model and evaluate its 37 measures by each of its 17 dimensions."""
    return _publish_and_reload(EQUIPMENT_METRICS, Warehouse.at(spark, output)).by_each(
        build_fleet_views(spark, data_dir, as_of)
    )


def standalone_equipment_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the asset-only model (no work orders) and evaluate its 20 measures by each of its 16 dimensions."""
    return _publish_and_reload(ASSET_VIEW_METRICS, Warehouse.at(spark, output)).by_each(
        build_fleet_views(spark, data_dir, as_of)
    )


def asset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets in each operational status by region and facility type."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.COUNT_MEASURES,
        "region",
        "facility_type",
    )


def certification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certification coverage, outcomes and pass rate by manufacturer."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.CERTIFICATION_MEASURES,
        "manufacturer",
    )


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase and contract value by region and contract status."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.FINANCIAL_MEASURES,
        "region",
        "contract_status",
    )


def deadline_metrics(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count past and upcoming warranty and inspection deadlines by facility."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir, as_of),
        measures.DEADLINE_MEASURES,
        "facility_name",
    )


def specification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean certified weight and temperature range by equipment type and material."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.SPECIFICATION_MEASURES,
        "equipment_type",
        "material_type",
    )


def cardinality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of facilities and manufacturers by equipment type and voltage."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.CARDINALITY_MEASURES,
        "equipment_type",
        "voltage_rating",
    )


def work_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work orders of each status and type by equipment type and operational status."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.WORK_ORDER_MEASURES,
        "equipment_type",
        "operational_status",
    )


def cost_downtime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maintenance cost, labor and downtime by manufacturer and equipment type."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir),
        measures.COST_MEASURES,
        "manufacturer",
        "equipment_type",
    )


def risk_metrics(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count assets at each risk level and urgent work orders by region and city."""
    return _query_measure_group(
        build_fleet_views(spark, data_dir, as_of),
        measures.RISK_MEASURES,
        "region",
        "city",
    )


def metrics_rollup(
    spark: SparkSession, data_dir: str, *, operational_status: str = "Active"
) -> DataFrame:
    """Roll up key measures for one operational status by region, facility and equipment type, with a grand total."""
    filters = {"operational_status": operational_status}
    return EQUIPMENT_METRICS.rollup(
        build_fleet_views(spark, data_dir), DRILL_PATH, DRILL_MEASURES, filters
    )


def corrected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract value per contract, labor per work order and pass rate per report, by region."""
    assets = build_fleet_views(spark, data_dir).governed_assets()
    return studies.compute_corrected_metrics(
        assets, read_table(spark, data_dir, "work_orders")
    )


def approximate_fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and cost percentiles by equipment type, for very large fleets."""
    return studies.compute_approximate_metrics(
        build_fleet_views(spark, data_dir).asset_model()
    )


def _query_measure_group(
    views: FleetViews, measure_group: Sequence[Field], *by: str
) -> DataFrame:
    return EQUIPMENT_METRICS.query(
        views, by, [measure.name for measure in measure_group]
    )


def _publish_and_reload(model: MetricModel, warehouse: Warehouse) -> MetricModel:
    model.publish(warehouse)
    return MetricModel.load(warehouse, model.name)
