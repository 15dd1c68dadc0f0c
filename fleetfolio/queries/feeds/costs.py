"""Cost queries for the refresh workloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.billing import daily_cost, monthly_cost
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.sources.tables import read_table

REFRESH_WORKLOAD_ID = "00000000-5eed-4000-8000-00000000a001"


def usage_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    workload_id: str = REFRESH_WORKLOAD_ID,
    as_of: date = REPORTING_DATE,
    days: int = 90,
) -> DataFrame:
    """Return a workload's recent cost by day and SKU at current list prices."""
    usage = read_table(spark, data_dir, "billing_usage")
    prices = read_table(spark, data_dir, "list_prices")
    return daily_cost(usage, prices, workload_id, as_of, days)


def usage_cost_at_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workload's cost by month and SKU at the prices in effect at the time of usage."""
    return monthly_cost(
        read_table(spark, data_dir, "billing_usage"),
        read_table(spark, data_dir, "list_prices"),
    )
