"""Fleet audits and analyses that do not fit the metric model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import exact
from fleetfolio.functions.status import CONDITIONAL, PASS
from fleetfolio.operators.fleet.assets import PRODUCT_LINE_KEY, join_facilities
from fleetfolio.operators.relational import lookup_join, union_all

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILE_ACCURACY = 10_000


def detect_join_fanout(
    inventory: DataFrame,
    facilities: DataFrame,
    certificates: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Find product lines that fan out in the asset view, using join key counts instead of building the view."""
    asset_counts = (
        join_facilities(inventory, facilities)
        .groupBy(*PRODUCT_LINE_KEY)
        .agg(F.count("*").alias("asset_rows"))
    )
    certificate_counts = certificates.groupBy(*PRODUCT_LINE_KEY).agg(
        F.count("*").alias("certificates")
    )
    contract_counts = contracts.groupBy("manufacturer").agg(
        F.count("*").alias("contracts")
    )
    return (
        asset_counts.transform(lookup_join, certificate_counts, PRODUCT_LINE_KEY)
        .transform(lookup_join, contract_counts, ["manufacturer"])
        .fillna(0)
        .filter("certificates > 1 OR contracts > 1")
        .withColumn(
            "view_rows",
            F.expr("asset_rows * greatest(certificates, 1) * greatest(contracts, 1)"),
        )
    )


def find_certification_gaps(assets: DataFrame) -> DataFrame:
    """Summarize assets with no certification id by product line: asset counts, facility count and purchase value."""
    return (
        assets.filter("NOT has_certification")
        .groupBy(*PRODUCT_LINE_KEY)
        .agg(
            F.count("*").alias("uncertified_assets"),
            F.count_if(F.col("operational_status") == "Active").alias("active_assets"),
            F.count_distinct("facility_id").alias("facilities"),
            F.expr(exact.exact_sum("purchase_price_usd", 2)).alias(
                "purchase_value_usd"
            ),
        )
    )


def filter_overdue_certified(assets: DataFrame, as_of: date) -> DataFrame:
    """Return assets with a passing certificate whose inspection was due before ``as_of``."""
    overdue = assets.filter(
        (F.col("certification_status") == PASS) & (F.col("next_inspection_due") < as_of)
    )
    return overdue.select(
        "asset_id",
        "facility_id",
        "facility_name",
        *PRODUCT_LINE_KEY,
        "operational_status",
        "certification_id",
        "next_inspection_due",
        F.datediff(F.lit(as_of), "next_inspection_due").alias("days_overdue"),
    ).distinct()


def filter_high_risk(maintenance: DataFrame) -> DataFrame:
    """Return assets in a maintenance view that have both a conditional certificate and open work orders."""
    at_risk = maintenance.filter(
        (F.col("certification_status") == CONDITIONAL) & (F.col("open_work_orders") > 0)
    )
    work_order_cols = [
        "open_work_orders",
        "next_scheduled_wo",
        "total_maintenance_cost_usd",
    ]
    return at_risk.select(
        "asset_id",
        "facility_name",
        *PRODUCT_LINE_KEY,
        "certification_id",
        *work_order_cols,
    ).distinct()


def filter_by_ip_rating(assets: DataFrame, rating: str) -> DataFrame:
    """Return assets whose inventory or certified ingress protection rating exactly matches ``rating``."""
    rating_cols = ["inventory_ip_rating", "certified_ip_rating"]
    matches = assets.filter(F.array_contains(F.array(*rating_cols), rating))
    return matches.select(
        "asset_id", "facility_name", *PRODUCT_LINE_KEY, *rating_cols, "certification_id"
    ).distinct()


def compare_maintenance_by_certification(assets: DataFrame) -> DataFrame:
    """Compare the work order counts of passing and conditional assets by equipment type.

    The correlation between status and work order count uses exact sums, so it is null if and only if
    either variable is constant.
    """
    observations = assets.filter(
        F.col("certification_status").isin(PASS, CONDITIONAL)
    ).select(
        "equipment_type",
        (F.col("certification_status") == CONDITIONAL).alias("conditional"),
        F.col("total_work_orders").cast("decimal(14,0)").alias("orders"),
    )
    is_conditional = F.col("conditional")
    orders = F.col("orders")
    count_pass = F.count_if(~is_conditional)
    count_conditional = F.count_if(is_conditional)
    sum_pass = F.sum(F.when(~is_conditional, orders))
    sum_conditional = F.sum(F.when(is_conditional, orders))
    scaled_cov = (sum_conditional * count_pass - sum_pass * count_conditional).cast(
        "double"
    )
    scaled_var = (
        F.count("*") * F.sum(orders * orders) - F.sum(orders) * F.sum(orders)
    ).cast("double")
    return observations.groupBy("equipment_type").agg(
        count_pass.alias("pass_assets"),
        count_conditional.alias("conditional_assets"),
        F.try_divide(sum_pass.cast("double"), count_pass).alias("pass_mean_orders"),
        F.try_divide(sum_conditional.cast("double"), count_conditional).alias(
            "conditional_mean_orders"
        ),
        F.round(
            F.try_divide(
                scaled_cov, F.sqrt(scaled_var * count_pass * count_conditional)
            ),
            9,
        ).alias("correlation"),
    )


def compute_corrected_metrics(
    assets: DataFrame, work_orders: DataFrame, by: str = "region"
) -> DataFrame:
    """Compute contract value, labor hours and pass rate at contract, work order and report grain respectively.

    The metric model's versions sum distinct amounts, take an average of averages and weight by asset.
    Each row of ``assets`` must have a single governing certificate and contract.
    """
    labor = work_orders.groupBy("asset_id").agg(
        F.sum(F.expr(exact.to_hundredths("labor_hours"))).alias("labor"),
        F.count("labor_hours").alias("orders"),
    )
    asset_labor = lookup_join(
        assets.select(by, "asset_id").distinct(), labor, ["asset_id"]
    )
    contracts = assets.dropDuplicates(
        [by, "manufacturer", "contract_id", "contract_annual_value_usd"]
    )
    reports = assets.filter("has_certification").dropDuplicates(
        [by, *PRODUCT_LINE_KEY, "certification_id", "certification_status"]
    )
    aggregates = [
        asset_labor.groupBy(by).agg(
            F.count("*").alias("distinct_assets"),
            F.expr(exact.ratio("SUM(labor)", "100 * SUM(orders)", 1)).alias(
                "labor_hours_per_order"
            ),
        ),
        contracts.groupBy(by).agg(
            F.expr(exact.exact_sum("contract_annual_value_usd", 2)).alias(
                "contract_value_usd"
            )
        ),
        reports.groupBy(by).agg(
            F.expr(
                exact.percentage(
                    f"COUNT_IF(certification_status = '{PASS}')", "COUNT(*)"
                )
            ).alias("report_pass_rate")
        ),
    ]
    measures = [
        "distinct_assets",
        "contract_value_usd",
        "labor_hours_per_order",
        "report_pass_rate",
    ]
    return (
        union_all(aggregates)
        .groupBy(by)
        .agg(*[F.max(name).alias(name) for name in measures])
    )


def compute_approximate_metrics(
    assets: DataFrame, by: str = "equipment_type"
) -> DataFrame:
    """Compute approximate distinct counts and cost percentiles. Only fixed-size sketches are shuffled."""

    def estimate_distinct_count(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    cost_percentiles = F.percentile_approx(
        "total_maintenance_cost_usd", [0.5, 0.95], PERCENTILE_ACCURACY
    )
    return assets.groupBy(by).agg(
        F.count("*").alias("total_assets"),
        estimate_distinct_count("manufacturer").alias("distinct_manufacturers"),
        estimate_distinct_count("inventory_model_number").alias("distinct_models"),
        cost_percentiles[0].alias("median_cost_usd"),
        cost_percentiles[1].alias("p95_cost_usd"),
    )
