"""Fleet metric models. Measures aggregate over asset view rows, so they are weighted by asset."""

from dataclasses import replace

from fleetfolio.functions import exact
from fleetfolio.operators.metrics import Field, MetricModel


def _make_dimension(column: str, comment: str) -> Field:
    return Field(column, column, comment)


def _make_asset_count(name: str, column: str, value: str) -> Field:
    return Field(
        name, f"COUNT_IF({column} = '{value}')", f"Assets whose {column} is {value}"
    )


def _make_risk_count(name: str, level: str) -> Field:
    return Field(
        name,
        f"COUNT_IF(startswith(risk_level, '{level}'))",
        f"Assets whose risk level is {level}",
    )


def _make_order_count(name: str, comment: str, column: str | None = None) -> Field:
    return Field(name, f"SUM({column or name})", comment)


def _make_exact_sum(column: str, scale: int, comment: str) -> Field:
    return Field(column, exact.exact_sum(column, scale), comment)


def _mark_joined(*fields: Field) -> tuple[Field, ...]:
    return tuple(replace(field, joined=True) for field in fields)


ASSET_DIMENSIONS = (
    _make_dimension("equipment_type", "Kind of equipment"),
    _make_dimension("manufacturer", "Maker, as spelt in the inventory"),
    _make_dimension("voltage_rating", "Rated voltage in the inventory"),
    _make_dimension("certification_status", "Outcome of the certification"),
    _make_dimension("certified_ip_rating", "Ingress protection on the certificate"),
    _make_dimension("safety_rating", "Safety standard that was assessed"),
    _make_dimension("material_type", "Main material on the certificate"),
    _make_dimension("compliance_standards", "Standards listed on the certificate"),
    _make_dimension("facility_name", "Site where the asset is installed"),
    _make_dimension("city", "City of the site"),
    _make_dimension("region", "Region of the site"),
    _make_dimension("facility_type", "Kind of site"),
    _make_dimension("operational_status", "Whether the asset is in service"),
    _make_dimension("warranty_status", "Expired, expiring within 90 days, or active"),
    _make_dimension("inspection_status", "Overdue, due within 30 days, or current"),
    _make_dimension("contract_status", "Stored status of the supplier contract"),
)
MAINTENANCE_DIMENSIONS = _mark_joined(
    _make_dimension("risk_level", "The most serious risk that applies")
)

COUNT_MEASURES = (
    Field("total_assets", "COUNT(*)", "All assets"),
    _make_asset_count("active_assets", "operational_status", "Active"),
    _make_asset_count(
        "assets_under_maintenance", "operational_status", "Under Maintenance"
    ),
    _make_asset_count("decommissioned_assets", "operational_status", "Decommissioned"),
)
CERTIFICATION_MEASURES = (
    Field(
        "certified_assets",
        "COUNT_IF(has_certification)",
        "Assets with a certification id",
    ),
    Field(
        "uncertified_assets",
        "COUNT_IF(NOT has_certification)",
        "Assets without a certification id",
    ),
    _make_asset_count("certification_pass_count", "certification_status", "PASS"),
    _make_asset_count(
        "conditional_certification_count", "certification_status", "CONDITIONAL"
    ),
    Field(
        "certification_pass_rate",
        exact.percentage(
            "COUNT_IF(certification_status = 'PASS')", "COUNT_IF(has_certification)"
        ),
        "Passes per 100 certified assets; above 100 where a status was read without an id",
    ),
)
FINANCIAL_MEASURES = (
    Field(
        "total_purchase_value_usd",
        exact.exact_sum("purchase_price_usd", 2),
        "Sum of purchase prices",
    ),
    Field(
        "avg_purchase_price_usd",
        exact.mean("purchase_price_usd", 2),
        "Mean purchase price",
    ),
    Field(
        "total_contract_value_usd",
        exact.from_hundredths(
            f"SUM(DISTINCT {exact.to_hundredths('contract_annual_value_usd')})", 2
        ),
        "Sum of the different annual contract values; contracts of equal value count once",
        distinct=True,
    ),
)
DEADLINE_MEASURES = (
    _make_asset_count("expired_warranties", "warranty_status", "Expired"),
    _make_asset_count("warranties_expiring_soon", "warranty_status", "Expiring Soon"),
    _make_asset_count("overdue_inspections", "inspection_status", "Overdue"),
    _make_asset_count("inspections_due_soon", "inspection_status", "Due Soon"),
)
SPECIFICATION_MEASURES = (
    Field(
        "average_weight_kg",
        exact.high_precision_mean("weight_kg", 1),
        "Mean certified weight",
    ),
    Field(
        "avg_operating_temp_range_c",
        exact.high_precision_mean("operating_temp_max_c - operating_temp_min_c", 1),
        "Mean width of the certified temperature range",
    ),
)
CARDINALITY_MEASURES = (
    Field(
        "distinct_facilities",
        "COUNT(DISTINCT facility_name)",
        "Different site names",
        distinct=True,
    ),
    Field(
        "distinct_manufacturers",
        "COUNT(DISTINCT manufacturer)",
        "Different maker spellings",
        distinct=True,
    ),
)
WORK_ORDER_MEASURES = _mark_joined(
    _make_order_count("total_work_orders", "Work orders in any state"),
    _make_order_count("open_work_orders", "Work orders that are open or in progress"),
    _make_order_count("completed_work_orders", "Work orders that are done"),
    _make_order_count("emergency_repairs", "Work orders for breakdowns"),
    _make_order_count("corrective_repairs", "Work orders for planned repairs"),
    _make_order_count("preventive_maintenance_count", "Work orders for routine upkeep"),
)
COST_MEASURES = _mark_joined(
    _make_exact_sum("total_maintenance_cost_usd", 2, "Labor and parts"),
    Field(
        "avg_maintenance_cost_per_asset_usd",
        exact.mean("total_maintenance_cost_usd", 2),
        "Mean labor and parts",
    ),
    _make_exact_sum("total_parts_cost_usd", 2, "Parts alone"),
    _make_exact_sum("total_labor_hours", 1, "Hours worked"),
    Field(
        "avg_labor_hours_per_work_order",
        exact.mean("avg_labor_hours_per_wo", 1),
        "Mean of the assets' own means; an asset without work orders counts as 0",
    ),
    _make_exact_sum("total_downtime_hours", 1, "Hours out of service"),
)
RISK_MEASURES = _mark_joined(
    _make_risk_count("high_risk_assets", "HIGH RISK"),
    _make_risk_count("medium_risk_assets", "MEDIUM RISK"),
    _make_risk_count("elevated_risk_assets", "ELEVATED"),
    _make_order_count(
        "critical_priority_work_orders",
        "Work orders of critical priority",
        "critical_priority_count",
    ),
    _make_order_count(
        "high_priority_work_orders",
        "Work orders of high priority",
        "high_priority_count",
    ),
)

ASSET_MEASURES = (
    COUNT_MEASURES
    + CERTIFICATION_MEASURES
    + FINANCIAL_MEASURES
    + DEADLINE_MEASURES
    + SPECIFICATION_MEASURES
    + CARDINALITY_MEASURES
)

# One row per asset, joined to deduplicated certificates and contracts and to its work-order summary.
EQUIPMENT_METRICS = MetricModel(
    name="equipment_metrics",
    source="governed_assets",
    joined_view="asset_model",
    dimensions=ASSET_DIMENSIONS + MAINTENANCE_DIMENSIONS,
    measures=ASSET_MEASURES + WORK_ORDER_MEASURES + COST_MEASURES + RISK_MEASURES,
    # Manufacturer is a join key for both the contract and certificate lookups.
    cluster_by="manufacturer",
)

# Metrics over the asset view only, where an asset is counted once per matching certificate and contract.
ASSET_VIEW_METRICS = MetricModel(
    name="asset_view_metrics",
    source="asset_view",
    dimensions=ASSET_DIMENSIONS,
    measures=ASSET_MEASURES,
)
