"""Forecast emergency repairs from asset age and work-order history at the asset and equipment type level."""

from datetime import UTC, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.fleet.maintenance import IS_CORRECTIVE, IS_EMERGENCY
from fleetfolio.operators.relational import lookup_join
from fleetfolio.session import checkpoint_dataframe

DAYS_PER_YEAR = 365

# Minimum exposure period, so that a single early work order does not inflate a new asset's rates.
MIN_EXPOSURE_DAYS = 90

# Work-order types whose annualized rates are used as features.
ORDER_TYPE_CONDITIONS = {
    "orders": "true",
    "emergencies": IS_EMERGENCY,
    "corrections": IS_CORRECTIVE,
}


def forecast_emergency_repairs(
    inventory: DataFrame,
    work_orders: DataFrame,
    cutoff: datetime,
    horizon_days: int = 180,
    recent_days: int = 365,
) -> DataFrame:
    """Predict the ``probability`` of an emergency repair within the horizon per asset purchased before ``cutoff``.

    Trains a logistic regression on a fleet snapshot from one horizon earlier, so labels are known by the
    cutoff. Features include work-order rates over each asset's full history and over the last
    ``recent_days``. Orders created at or after the cutoff are excluded to prevent data leakage.
    """
    snapshot_times = {"then": cutoff - timedelta(horizon_days), "now": cutoff}
    historical_orders = work_orders.filter(F.col("created_at") < cutoff)
    order_stats = historical_orders.groupBy("asset_id").agg(
        *[
            _count_orders(as_of, recent_days).alias(name)
            for name, as_of in snapshot_times.items()
        ],
        F.max(_is_created_within(cutoff, horizon_days) & F.expr(IS_EMERGENCY)).alias(
            "broke_down"
        ),
        F.min(F.unix_seconds("created_at")).alias("first_order"),
    )
    assets = inventory.groupBy("asset_id").agg(
        F.min("purchase_date").alias("bought"), F.min("equipment_type").alias("kind")
    )
    fleet = checkpoint_dataframe(
        assets.join(order_stats, "asset_id", "left").fillna(
            {"broke_down": False, "kind": ""}
        )
    )
    history_start = datetime.fromtimestamp(
        fleet.agg(F.min("first_order")).first()[0] or cutoff.timestamp(), UTC
    )
    training_df, scoring_df = (
        _with_features(fleet, name, as_of, recent_days, history_start)
        for name, as_of in snapshot_times.items()
    )
    return scoring_df.select(
        "asset_id", F.round(_fit_probability_expr(training_df), 6).alias("probability")
    )


def _fit_probability_expr(labeled_df: DataFrame) -> Column:
    """Fit a model and return P(``broke_down``) as an expression over ``features``; constant if all labels match."""
    label = F.col("broke_down").cast("double").alias("label")
    training_df = checkpoint_dataframe(
        labeled_df.select(array_to_vector(F.col("features")).alias("features"), label)
    )
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=1 / row_count, tol=1e-5).fit(training_df)
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def _with_features(
    fleet: DataFrame,
    counts_col: str,
    as_of: datetime,
    recent_days: int,
    history_start: datetime,
) -> DataFrame:
    """Return assets purchased before ``as_of`` with point-in-time features. Records begin at ``history_start``."""
    age_days = F.datediff(F.lit(as_of.astimezone(UTC).date()), "bought")
    rates = {}
    for period, days in {
        "recent": recent_days,
        "all": (as_of - history_start).days,
    }.items():
        exposure_years = (
            F.greatest(F.least(age_days, F.lit(days)), F.lit(MIN_EXPOSURE_DAYS))
            / DAYS_PER_YEAR
        )
        # Log-transform the rates so a catch-all asset with thousands of orders does not dominate the fit.
        for name in (f"{period}_{order_type}" for order_type in ORDER_TYPE_CONDITIONS):
            rates[name] = F.log1p(
                F.zeroifnull(F.col(counts_col)[name]) / exposure_years
            )
    asset_rates = fleet.filter(age_days > 0).withColumns(rates)
    peer_rates = asset_rates.groupBy("kind").agg(
        F.avg("recent_emergencies").alias("peer_emergencies")
    )
    features = F.array(*rates, "peer_emergencies", F.log1p(age_days / DAYS_PER_YEAR))
    return lookup_join(asset_rates, peer_rates, ["kind"]).withColumn(
        "features", features
    )


def _count_orders(as_of: datetime, recent_days: int) -> Column:
    period_filters = {
        "recent": _is_created_within(as_of, recent_days),
        "all": F.col("created_at") < as_of,
    }
    counts = [
        F.count_if(in_period & F.expr(condition)).alias(f"{period}_{order_type}")
        for period, in_period in period_filters.items()
        for order_type, condition in ORDER_TYPE_CONDITIONS.items()
    ]
    return F.struct(*counts)


def _is_created_within(end: datetime, days: int) -> Column:
    return (F.col("created_at") >= end - timedelta(days)) & (F.col("created_at") < end)
