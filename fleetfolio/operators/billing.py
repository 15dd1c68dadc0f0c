"""Compute the cost of refresh jobs from metered usage and list prices."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.operators.relational import lookup_join

PRICE_KEY_COLUMNS = ("sku_name", "cloud")
WORKLOAD_ID_COLUMN = "usage_metadata.dlt_pipeline_id"


def daily_cost(
    usage: DataFrame,
    prices: DataFrame,
    workload_id: str,
    as_of: date,
    lookback_days: int = 90,
) -> DataFrame:
    """Estimate a workload's recent cost per day and SKU at current prices, sorted by date descending.

    Usage without a current price costs 0, and usage with two current prices is counted once for each.
    """
    group_cols = ["usage_date", "sku_name", "billing_origin_product", "usage_unit"]
    recent_usage = usage.filter(
        (F.col(WORKLOAD_ID_COLUMN) == workload_id)
        & (F.col("usage_date") >= as_of - timedelta(lookback_days))
    )
    daily_usage = recent_usage.groupBy(*group_cols, "cloud").agg(
        F.sum("usage_quantity").alias("usage_quantity")
    )
    current_prices = prices.filter("price_end_time IS NULL").select(
        *PRICE_KEY_COLUMNS, F.col("pricing.default").alias("price")
    )
    return (
        lookup_join(daily_usage, current_prices, PRICE_KEY_COLUMNS)
        .groupBy(*group_cols)
        .agg(_total_quantity(), _total_cost().alias("estimated_cost_usd"))
        .orderBy(F.desc("usage_date"))
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods per SKU and cloud, each with its effective price or null.

    A null bound means unbounded. Where list prices overlap, the latest start time takes precedence, with
    ties broken by the highest price. The computation scales only with the number of price changes per key.
    """
    list_prices = prices.groupBy(
        *PRICE_KEY_COLUMNS, "price_start_time", "price_end_time"
    ).agg(F.max("pricing.default").alias("price"))
    bounds = F.explode(
        F.array(F.lit(None), "price_start_time", "price_end_time")
    ).alias("valid_from")
    next_bound = F.lead("valid_from").over(
        Window.partitionBy(*PRICE_KEY_COLUMNS).orderBy("valid_from")
    )
    periods = (
        list_prices.select(*PRICE_KEY_COLUMNS, bounds)
        .distinct()
        .withColumn("valid_until", next_bound)
    )
    candidate_price = F.when(
        _in_interval("valid_from", "price_start_time", "price_end_time"),
        F.struct("price_start_time", "price"),
    )
    return (
        periods.join(list_prices, list(PRICE_KEY_COLUMNS))
        .groupBy(*PRICE_KEY_COLUMNS, "valid_from", "valid_until")
        .agg(F.max(candidate_price)["price"].alias("price"))
    )


def monthly_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the cost per workload, month and SKU using the price effective at the usage start time.

    Each usage row matches at most one price period, so no ranking or deduplication is needed. Rows left
    unmatched because of a missing start time or list price are counted as unpriced.
    """
    in_period = _in_interval("usage_start_time", "valid_from", "valid_until")
    return (
        lookup_join(
            usage, price_periods(prices), PRICE_KEY_COLUMNS, condition=in_period
        )
        .groupBy(
            F.col(WORKLOAD_ID_COLUMN).alias("workload_id"),
            F.trunc("usage_date", "month").alias("usage_month"),
            "sku_name",
        )
        .agg(
            _total_quantity(),
            _total_cost().alias("cost_usd"),
            F.count_if(F.isnull("price")).alias("unpriced_rows"),
        )
    )


def _in_interval(timestamp_col: str, start_col: str, end_col: str) -> Column:
    return F.expr(
        f"({start_col} IS NULL OR {start_col} <= {timestamp_col}) AND ({end_col} IS NULL OR {timestamp_col} < {end_col})"
    )


def _total_quantity() -> Column:
    return F.sum("usage_quantity").cast("decimal(28,4)").alias("total_quantity")


def _total_cost() -> Column:
    # Spark reduces a high-precision decimal product to scale 6, which is enough when the price is in cents.
    price_cents = (F.zeroifnull("price") * 100).cast("decimal(18,2)")
    return (F.round(F.sum(F.col("usage_quantity") * price_cents)) / 100).cast(
        "decimal(28,2)"
    )
