"""Queries that answer common fleet management questions."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfolio.operators.fleet import studies
from fleetfolio.operators.fleet.forecast import forecast_emergency_repairs
from fleetfolio.operators.fleet.measures import EQUIPMENT_METRICS
from fleetfolio.operators.fleet.views import FleetViews
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.queries.inputs import build_fleet_views, read_landed_certificates
from fleetfolio.sources.tables import read_table

FORECAST_CUTOFF = datetime(2025, 8, 1, tzinfo=UTC)
PASS_RATE_MEASURES = (
    "total_assets",
    "certified_assets",
    "certification_pass_count",
    "certification_pass_rate",
)


def pass_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The certification pass rate of each equipment type, with the counts behind it."""
    return EQUIPMENT_METRICS.query(
        build_fleet_views(spark, data_dir), ["equipment_type"], PASS_RATE_MEASURES
    )


def landed_pass_rate_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate by manufacturer, using certificates parsed from the landed report files."""
    views = FleetViews(
        partial(read_table, spark, data_dir),
        read_landed_certificates(spark, data_dir),
        REPORTING_DATE,
    )
    return EQUIPMENT_METRICS.query(views, ["manufacturer"], PASS_RATE_MEASURES)


def below_full_pass(
    spark: SparkSession, data_dir: str, *, equipment_type: str = "Brake Chopper Module"
) -> DataFrame:
    """Return manufacturers with a pass rate below 100% for the given equipment type."""
    measures = [
        "certified_assets",
        "conditional_certification_count",
        "certification_pass_rate",
    ]
    filters = {"equipment_type": equipment_type}
    pass_rates = EQUIPMENT_METRICS.query(
        build_fleet_views(spark, data_dir), ["manufacturer"], measures, filters
    )
    return pass_rates.filter("certification_pass_rate < 100")


def cost_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset count and total maintenance cost by facility."""
    measures = ["total_assets", "total_maintenance_cost_usd"]
    return EQUIPMENT_METRICS.query(
        build_fleet_views(spark, data_dir), ["facility_name"], measures
    )


def assets_at_facility(
    spark: SparkSession,
    data_dir: str,
    *,
    facility_id: str = "FAC-001",
    manufacturer: str = "Quorvane Industrial",
    equipment_type: str = "Soft Start Cabinet",
) -> DataFrame:
    """Count a facility's assets by certification status, in total and for the given product line."""
    facility_assets = (
        build_fleet_views(spark, data_dir)
        .governed_assets()
        .filter(F.col("facility_id") == facility_id)
    )
    in_product_line = (F.col("manufacturer") == manufacturer) & (
        F.col("equipment_type") == equipment_type
    )
    counts = [
        F.count("*").alias("total_assets"),
        F.count_if(in_product_line).alias("selected_assets"),
    ]
    return facility_assets.groupBy("certification_status").agg(*counts)


def widest_temp_range(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the ``top`` equipment types with the widest mean certified temperature range."""
    measure = "avg_operating_temp_range_c"
    ranges = EQUIPMENT_METRICS.query(
        build_fleet_views(spark, data_dir), ["equipment_type"], [measure]
    ).dropna(subset=[measure])
    order = [F.desc(measure), "equipment_type"]
    return (
        ranges.orderBy(*order)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def high_risk_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets with open work orders and at least one conditional certificate."""
    views = build_fleet_views(spark, data_dir)
    assets = views.assets_by_certificate("certification_id", "certification_status")
    return studies.filter_high_risk(views.maintenance_view(assets))


def assets_with_rating(
    spark: SparkSession, data_dir: str, *, rating: str = "IP67"
) -> DataFrame:
    """Return assets with the given ingress protection rating in the inventory or on any certificate."""
    assets = build_fleet_views(spark, data_dir).assets_by_certificate(
        "certification_id", "ip_rating"
    )
    return studies.filter_by_ip_rating(assets, rating)


def overdue_certified_assets(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return assets with a passing certificate and an overdue inspection."""
    return studies.filter_overdue_certified(
        build_fleet_views(spark, data_dir, as_of).governed_assets(), as_of
    )


def maintenance_by_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare maintenance of conditionally certified and passing assets by equipment type."""
    return studies.compare_maintenance_by_certification(
        build_fleet_views(spark, data_dir).asset_model()
    )


def emergency_repair_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Estimate each asset's probability of an emergency repair in the 180 days after ``cutoff``."""
    inventory = read_table(spark, data_dir, "equipment_inventory")
    return forecast_emergency_repairs(
        inventory, read_table(spark, data_dir, "work_orders"), cutoff
    )
