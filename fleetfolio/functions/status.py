"""Business rules that classify a single asset or contract as of a given date."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions import exact

PASS = "PASS"
CONDITIONAL = "CONDITIONAL"

# Risk levels, most severe first. Dashboards match on these exact labels.
CONDITIONAL_WITH_OPEN_WORK = "HIGH RISK — Conditional cert with open work orders"
CONDITIONAL_CERTIFICATE = "MEDIUM RISK — Conditional certification"
OVERDUE_INSPECTION = "MEDIUM RISK — Overdue inspection"
FREQUENT_EMERGENCIES = "ELEVATED — Frequent emergency repairs"
NORMAL = "NORMAL"


def deadline_status(
    deadline: Column, as_of: date, notice_days: int, labels: tuple[str, str, str]
) -> Column:
    """Label a deadline as overdue, due within the notice period, or current. A null deadline counts as current."""
    overdue, due_soon, current = labels
    return (
        F.when(deadline < as_of, overdue)
        .when(deadline < as_of + timedelta(notice_days), due_soon)
        .otherwise(current)
    )


def expiry_status(end_date: Column, as_of: date, notice_days: int = 90) -> Column:
    """Return the expiry status of a warranty or supplier contract."""
    return deadline_status(
        end_date, as_of, notice_days, ("Expired", "Expiring Soon", "Active")
    )


def inspection_status(due_date: Column, as_of: date, notice_days: int = 30) -> Column:
    return deadline_status(
        due_date, as_of, notice_days, ("Overdue", "Due Soon", "Current")
    )


def maintenance_cost(
    labor_hours_col: str, parts_usd_col: str, hourly_rate: float = 85
) -> Column:
    """Compute labor cost at ``hourly_rate`` plus parts cost, rounded to the cent. Nulls count as 0."""
    hours, parts = (
        exact.to_hundredths(f"COALESCE({column}, 0)")
        for column in (labor_hours_col, parts_usd_col)
    )
    return F.expr(
        exact.ratio(f"{hours} * {round(hourly_rate * 100)} + {parts} * 100", "10000", 2)
    )


def risk_level(as_of: date, emergency_threshold: int = 3) -> Column:
    """Return the most severe applicable risk level from a row's certificate, inspection and work-order columns."""
    is_conditional = F.col("certification_status") == CONDITIONAL
    rules = {
        CONDITIONAL_WITH_OPEN_WORK: is_conditional & (F.col("open_work_orders") > 0),
        CONDITIONAL_CERTIFICATE: is_conditional,
        OVERDUE_INSPECTION: F.col("next_inspection_due") < as_of,
        FREQUENT_EMERGENCIES: F.col("emergency_repairs") >= emergency_threshold,
    }
    return F.coalesce(
        *[F.when(condition, label) for label, condition in rules.items()], F.lit(NORMAL)
    )
