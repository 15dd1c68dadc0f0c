"""Aggregate work-order history per asset and derive maintenance cost and risk.

Summaries are built in two steps. Partial aggregates (``tallies``) are unrounded and can be merged with
those of new orders, so a stream can update them incrementally; ``finalize_aggregates`` rounds them once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import exact
from fleetfolio.functions.status import maintenance_cost, risk_level
from fleetfolio.operators.relational import get_top_row_per_key, lookup_join

IS_OPEN = "status IN ('Open', 'In Progress')"
IS_EMERGENCY = "work_order_type = 'Emergency Repair'"
IS_CORRECTIVE = "work_order_type = 'Corrective Repair'"

# Filter condition for each count column in the summary.
ORDER_COUNT_CONDITIONS = {
    "total_work_orders": "true",
    "completed_work_orders": "status = 'Completed'",
    "open_work_orders": IS_OPEN,
    "emergency_repairs": IS_EMERGENCY,
    "corrective_repairs": IS_CORRECTIVE,
    "preventive_maintenance_count": "work_order_type = 'Preventive Maintenance'",
    "critical_priority_count": "priority = 'Critical'",
    "high_priority_count": "priority = 'High'",
}

# Maps each partial aggregate column to its (aggregate function, per-order input expression).
ORDER_AGGREGATES = {
    **{
        name: ("SUM", f"IF({condition}, 1, 0)")
        for name, condition in ORDER_COUNT_CONDITIONS.items()
    },
    "orders_with_labor": ("SUM", "IF(labor_hours IS NULL, 0, 1)"),
    "labor": ("SUM", exact.to_hundredths("labor_hours")),
    "parts": ("SUM", exact.to_hundredths("parts_cost_usd")),
    "downtime": ("SUM", exact.to_hundredths("downtime_hours")),
    "last_completed_wo": ("MAX", "IF(status = 'Completed', completed_date, NULL)"),
    "next_scheduled_wo": ("MIN", "IF(status = 'Open', scheduled_date, NULL)"),
}

ROUNDED_AMOUNTS = {
    "total_labor_hours": exact.from_hundredths("labor", 1),
    "total_parts_cost_usd": exact.from_hundredths("parts", 2),
    "total_downtime_hours": exact.from_hundredths("downtime", 1),
    "avg_labor_hours_per_wo": exact.ratio("labor", "100 * orders_with_labor", 1),
}

# Output columns of the summary and the maintenance view, in order.
SUMMARY_COLUMNS = """
    total_work_orders completed_work_orders open_work_orders emergency_repairs corrective_repairs
    preventive_maintenance_count total_labor_hours total_parts_cost_usd total_downtime_hours
    avg_labor_hours_per_wo last_completed_wo next_scheduled_wo critical_priority_count high_priority_count
""".split()
MAINTENANCE_VIEW_COLUMNS = f"""
    asset_id model_number equipment_type manufacturer serial_number operational_status facility_name city region
    {" ".join(SUMMARY_COLUMNS)} total_maintenance_cost_usd
    certification_id certification_status safety_rating compliance_standards risk_level
    last_inspection_date next_inspection_due inspection_status contract_status sla_response_hours
""".split()

# Work-order statuses, from lowest to highest precedence.
STATUS_PROGRESSION = ["Open", "In Progress", "Cancelled", "Completed"]


def to_partial_aggregates(work_orders: DataFrame) -> DataFrame:
    """Convert each work order to a partial aggregate row."""
    return work_orders.selectExpr(
        "asset_id",
        *[f"{expr} AS {name}" for name, (_, expr) in ORDER_AGGREGATES.items()],
    )


def combine_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates per asset. Map-side aggregation avoids skew from a catch-all asset."""
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in ORDER_AGGREGATES.items()
    ]
    return tallies.groupBy("asset_id").agg(*agg_exprs)


def finalize_aggregates(tallies: DataFrame) -> DataFrame:
    amount_exprs = {
        name: f"COALESCE({expr}, 0) AS {name}" for name, expr in ROUNDED_AMOUNTS.items()
    }
    return tallies.selectExpr(
        "asset_id", *[amount_exprs.get(name, name) for name in SUMMARY_COLUMNS]
    )


def work_order_summary(work_orders: DataFrame) -> DataFrame:
    """Aggregate counts, labor, parts, downtime, recency and priority per asset. Rows are not deduplicated."""
    return finalize_aggregates(combine_tallies(to_partial_aggregates(work_orders)))


def with_maintenance_cost(summaries: DataFrame, hourly_rate: float = 85) -> DataFrame:
    """Add the total maintenance cost, computed from the already rounded labor hours and parts cost."""
    cost = maintenance_cost("total_labor_hours", "total_parts_cost_usd", hourly_rate)
    return summaries.withColumn("total_maintenance_cost_usd", cost)


def with_maintenance(
    assets: DataFrame, summary: DataFrame, as_of: date, hourly_rate: float = 85
) -> DataFrame:
    """Enrich each asset view row with its work-order summary, cost and risk level, preserving the row count."""
    return (
        lookup_join(
            assets, summary.selectExpr("asset_id", *SUMMARY_COLUMNS), ["asset_id"]
        )
        .selectExpr(
            *assets.columns, "inventory_model_number AS model_number", *SUMMARY_COLUMNS
        )
        .fillna(0, [*ORDER_COUNT_CONDITIONS, *ROUNDED_AMOUNTS])
        .transform(with_maintenance_cost, hourly_rate)
        .withColumn("risk_level", risk_level(as_of))
    )


def maintenance_view(assets: DataFrame, summary: DataFrame, as_of: date) -> DataFrame:
    """Return one row of maintenance history, cost and risk per asset view row."""
    return with_maintenance(assets, summary, as_of).selectExpr(
        *MAINTENANCE_VIEW_COLUMNS
    )


def current_orders(work_orders: DataFrame) -> DataFrame:
    """Deduplicate work orders by ID, keeping the most advanced status and breaking ties by highest column values."""
    status_rank = F.zeroifnull(
        F.array_position(F.lit(STATUS_PROGRESSION), F.col("status"))
    )
    return get_top_row_per_key(
        work_orders, ["work_order_id"], [status_rank, *work_orders.columns]
    )
