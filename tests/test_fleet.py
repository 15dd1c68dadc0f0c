"""Tests for asset views, maintenance rules, metrics and billing, using handwritten test data."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetfolio.functions import exact, status
from fleetfolio.operators import billing
from fleetfolio.operators.fleet import studies
from fleetfolio.operators.fleet.assets import (
    asset_view,
    deduplicate_certificates,
    deduplicate_contracts,
)
from fleetfolio.operators.fleet.maintenance import (
    current_orders,
    with_maintenance,
    work_order_summary,
)
from fleetfolio.operators.fleet.measures import ASSET_VIEW_METRICS, EQUIPMENT_METRICS
from fleetfolio.operators.metrics import Field, MetricModel
from fleetfolio.operators.quality import validate_feeds
from fleetfolio.sources import scratch
from tests.support import (
    assert_same_rows,
    certificates,
    get_executed_plan,
    collect_as_dict,
    collect_records,
    count_shuffled_rows,
    table,
)

TODAY = date(2026, 2, 17)
PRODUCT_LINE = {"manufacturer": "Acme", "equipment_type": "Pump"}


def make_asset(asset_id, **values):
    return {"asset_id": asset_id, "facility_id": "F", **PRODUCT_LINE, **values}


def build_asset_view(spark, assets, certs=(), contracts=(), governed=False):
    certs = certificates(spark, certs)
    contracts = table(spark, "manufacturer_contracts", list(contracts))
    if governed:
        certs = deduplicate_certificates(certs)
        contracts = deduplicate_contracts(contracts)
    facilities = table(
        spark,
        "facilities",
        [{"facility_id": "F", "region": "North"}, {"facility_id": "G"}],
    )
    return asset_view(
        table(spark, "equipment_inventory", assets), facilities, certs, contracts, TODAY
    )


def add_maintenance_summary(assets, orders):
    return with_maintenance(
        assets,
        work_order_summary(table(assets.sparkSession, "work_orders", orders)),
        TODAY,
    )


def measure(df, name):
    return EQUIPMENT_METRICS.query(lambda _: df, measures=[name]).first()[name]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            status.expiry_status,
            {
                -1: "Expired",
                0: "Expiring Soon",
                89: "Expiring Soon",
                90: "Active",
                None: "Active",
            },
        ),
        (
            status.inspection_status,
            {
                -1: "Overdue",
                0: "Due Soon",
                29: "Due Soon",
                30: "Current",
                None: "Current",
            },
        ),
    ],
)
def test_deadline_thresholds_are_exclusive_and_null_dates_are_not_flagged(
    spark, rule, expected
):
    offsets = spark.createDataFrame([(offset,) for offset in expected], "days int")
    assert (
        collect_as_dict(
            offsets.withColumn("band", rule(F.date_add(F.lit(TODAY), "days"), TODAY)),
            "days",
            "band",
        )
        == expected
    )


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (1, 20),
        (-1, 20),
        (49_999_999, 10**9),
        (-49_999_999, 10**9),
        (2, 3),
        (10**17, 7 * 10**9),
        (0, 5),
        (5, 0),
    ]
    result = (
        spark.createDataFrame(pairs, "a long, b long")
        .selectExpr("a", "b", exact.ratio("a", "b", 1))
        .collect()
    )
    for a, b, quotient in result:
        expected = (
            int(Fraction(10 * a, b) + Fraction(1 if a > 0 else -1, 2)) / 10
            if b
            else None
        )
        assert quotient == expected


def test_sum_and_mean_avoid_floating_point_error(spark):
    amounts = spark.createDataFrame([(0.15,), (0.15,), (0.15,), (None,)], "x double")
    assert tuple(
        amounts.selectExpr(exact.exact_sum("x", 1), exact.mean("x", 1)).first()
    ) == (0.5, 0.2)


def test_asset_view_joins_fan_out_unless_inputs_are_deduplicated(spark):
    certs = [
        {**PRODUCT_LINE, "certification_id": cert_id} for cert_id in ("C1", "C2", None)
    ]
    contracts = [
        {"contract_id": "K9", "manufacturer": "Acme"},
        {"contract_id": "K1", "manufacturer": "Acme", "end_date": date(2020, 1, 1)},
    ]
    assert build_asset_view(spark, [make_asset("A")], certs, contracts).count() == 6
    [row] = collect_records(
        build_asset_view(spark, [make_asset("A")], certs, contracts, governed=True)
    )
    assert (row["certification_id"], row["contract_id"]) == ("C2", "K1")


def test_asset_view_matches_join_keys_exactly_and_drops_unknown_facilities(spark):
    assets = [
        make_asset("A"),
        make_asset("B", manufacturer="ACME"),
        make_asset("C", manufacturer=None),
        make_asset("D", facility_id="X"),
    ]
    certs = [
        {**PRODUCT_LINE, "certification_id": "C1"},
        {"equipment_type": "Pump", "certification_id": "C2"},
    ]
    assert collect_as_dict(
        build_asset_view(spark, assets, certs), "asset_id", "has_certification"
    ) == {"A": True, "B": False, "C": False}


def test_highest_severity_risk_takes_precedence(spark):
    overdue_date = TODAY - timedelta(1)
    assets = [make_asset("A"), make_asset("B", next_inspection_due=overdue_date)]
    assets += [
        make_asset(asset_id, manufacturer="Other", next_inspection_due=due_date)
        for asset_id, due_date in zip("CDE", (overdue_date, TODAY, None))
    ]
    emergency = {"work_order_type": "Emergency Repair", "status": "Completed"}
    orders = [
        {"asset_id": "A", "status": "In Progress"},
        *[{"asset_id": asset_id, **emergency} for asset_id in "CCCDDDEE"],
    ]
    df = add_maintenance_summary(
        build_asset_view(
            spark, assets, [{**PRODUCT_LINE, "certification_status": "CONDITIONAL"}]
        ),
        orders,
    )
    assert collect_as_dict(df, "asset_id", "risk_level") == {
        "A": status.CONDITIONAL_WITH_OPEN_WORK,
        "B": status.CONDITIONAL_CERTIFICATE,
        "C": status.OVERDUE_INSPECTION,
        "D": status.FREQUENT_EMERGENCIES,
        "E": status.NORMAL,
    }


def test_cost_uses_rounded_hours_and_next_scheduled_excludes_in_progress_orders(spark):
    order = {"asset_id": "A", "status": "In Progress", "scheduled_date": TODAY}
    [row] = collect_records(
        add_maintenance_summary(
            build_asset_view(spark, [make_asset("A")]),
            [{**order, "labor_hours": 1.04, "parts_cost_usd": 10.0}],
        )
    )
    assert (row["total_labor_hours"], row["total_maintenance_cost_usd"]) == (1.0, 95.0)
    assert (row["open_work_orders"], row["next_scheduled_wo"]) == (1, None)


def test_corrected_metrics_fix_known_aggregation_errors(spark):
    other_product_line = {"manufacturer": "Bolt", "equipment_type": "Pump"}
    pass_status = {"certification_status": "PASS"}
    contracts = [
        {"contract_id": name, "manufacturer": name, "annual_value_usd": 100.0}
        for name in ("Acme", "Bolt")
    ]
    certs = [
        {**PRODUCT_LINE, **pass_status, "certification_id": "C"},
        {**other_product_line, **pass_status},
    ]
    orders = [{"asset_id": "A", "labor_hours": hours} for hours in (2.0, 4.0)]
    df = add_maintenance_summary(
        build_asset_view(
            spark,
            [make_asset("A"), make_asset("B", **other_product_line)],
            certs,
            contracts,
        ),
        orders,
    )
    assert measure(df, "certification_pass_rate") == 200.0
    assert measure(df, "total_contract_value_usd") == 100.0
    assert measure(df, "avg_labor_hours_per_work_order") == 1.5
    corrected = studies.compute_corrected_metrics(
        df, table(spark, "work_orders", orders)
    )
    assert tuple(corrected.first()) == ("North", 2, 200.0, 3.0, 100.0)


def test_correlation_is_null_when_either_variable_is_constant(spark):
    rows = [
        ("flat", "PASS", 3),
        ("flat", "CONDITIONAL", 3),
        ("one", "PASS", 1),
        ("one", "PASS", 2),
    ]
    rows += [("both", "PASS", 0), ("both", "CONDITIONAL", 10**12), ("both", "Pass", 5)]
    assets = spark.createDataFrame(
        rows,
        "equipment_type string, certification_status string, total_work_orders long",
    )
    result = collect_as_dict(
        studies.compare_maintenance_by_certification(assets),
        "equipment_type",
        "correlation",
    )
    assert result == {"flat": None, "one": None, "both": 1.0}


def test_approximate_metrics_are_within_error_bounds(spark):
    assets = spark.range(40_000).selectExpr(
        "IF(id < 2, NULL, 'Pump') AS equipment_type",
        "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id % 900) END AS manufacturer",
        "string(id) AS inventory_model_number",
        "double(id) AS total_maintenance_cost_usd",
    )
    small_group, large_group = collect_records(
        studies.compute_approximate_metrics(assets).orderBy("total_assets")
    )
    assert (small_group["total_assets"], small_group["distinct_manufacturers"]) == (
        2,
        1,
    )
    assert large_group["distinct_manufacturers"] == pytest.approx(900, rel=0.05)
    assert large_group["distinct_models"] == pytest.approx(39_998, rel=0.05)
    assert [
        large_group["median_cost_usd"],
        large_group["p95_cost_usd"],
    ] == pytest.approx([20_000, 38_000], abs=400)


def test_describe_lists_dimensions_and_measures(spark):
    for model, expected_counts in (
        (EQUIPMENT_METRICS, (17, 37)),
        (ASSET_VIEW_METRICS, (16, 20)),
    ):
        field_counts = (
            model.describe(spark).filter("comment != ''").groupBy("kind").count()
        )
        assert collect_as_dict(field_counts, "kind", "count") == dict(
            zip(("dimension", "measure"), expected_counts)
        )


def test_republishing_overwrites_model_definition(warehouse):
    EQUIPMENT_METRICS.publish(warehouse)
    assert MetricModel.load(warehouse, EQUIPMENT_METRICS.name) == EQUIPMENT_METRICS
    updated_model = replace(
        EQUIPMENT_METRICS, measures=(Field("rows", "COUNT(*)", "All rows"),)
    )
    updated_model.publish(warehouse)
    assert MetricModel.load(warehouse, updated_model.name) == updated_model


def test_joined_view_is_read_only_when_required_by_field_or_filter(spark):
    df = add_maintenance_summary(build_asset_view(spark, [make_asset("A")]), [])
    requested_views = []

    def load_view(name):
        requested_views.append(name)
        return df

    EQUIPMENT_METRICS.query(load_view, ["region"], ["total_assets"])
    EQUIPMENT_METRICS.query(load_view, ["region"], ["open_work_orders"])
    EQUIPMENT_METRICS.query(
        load_view, ["region"], ["total_assets"], {"risk_level": "NORMAL"}
    )
    assert requested_views == ["governed_assets", "asset_model", "asset_model"]


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ({"region": "North"}, 2),
        ({"region": None}, 1),
        ({"region": ["North", None]}, 3),
        ("asset_id > 'A'", 2),
    ],
)
def test_filters(spark, where, expected):
    df = build_asset_view(
        spark, [make_asset("A"), make_asset("B"), make_asset("C", facility_id="G")]
    )
    assert (
        EQUIPMENT_METRICS.query(
            lambda _: df, measures=["total_assets"], where=where
        ).first()[0]
        == expected
    )


def test_query_accepts_field_display_names(spark):
    df = build_asset_view(spark, [make_asset("A", purchase_price_usd=2.5)])
    result = EQUIPMENT_METRICS.query(
        lambda _: df, ["Region"], ["Avg Purchase Price (USD)"], {"Manufacturer": "Acme"}
    )
    assert collect_records(result) == [
        {"region": "North", "avg_purchase_price_usd": 2.5}
    ]


def test_query_rejects_unknown_fields():
    with pytest.raises(ValueError, match="colour"):
        EQUIPMENT_METRICS.query(None, ["colour"])


def test_rollup_distinguishes_null_values_from_totals(spark):
    df = build_asset_view(
        spark, [make_asset("A"), make_asset("B"), make_asset("C", facility_id="G")]
    )
    result = EQUIPMENT_METRICS.rollup(
        lambda _: df, ["region"], ["total_assets", "distinct_manufacturers"]
    )
    assert set(map(tuple, result.collect())) == {
        (0, None, 3, 1),
        (1, None, 1, 1),
        (1, "North", 2, 1),
    }


@pytest.mark.parametrize("where", [None, "false"])
def test_clustering_preserves_measures_for_nulls_duplicates_and_empty_input(
    spark, where
):
    assets = [
        make_asset("A"),
        make_asset("A"),
        make_asset("B", manufacturer=None),
        make_asset("C", manufacturer="", facility_id="G"),
    ]
    contracts = [
        {"manufacturer": name, "annual_value_usd": 7.5} for name in ("Acme", "", None)
    ]
    df = add_maintenance_summary(
        build_asset_view(spark, assets, contracts=contracts, governed=True),
        [{"asset_id": "A"}, {}],
    )
    result = EQUIPMENT_METRICS.by_each(lambda _: df, where=where)
    assert_same_rows(
        result,
        replace(EQUIPMENT_METRICS, cluster_by=None).by_each(lambda _: df, where=where),
    )
    total = result.filter("dimension = 'total'").first()
    expected = (0, 0, None) if where else (4, 2, 7.5)
    assert (
        total.total_assets,
        total.distinct_manufacturers,
        total.total_contract_value_usd,
    ) == expected


def test_clustering_reduces_distinct_shuffle_and_splits_skewed_partition(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(scratch, "ONE_TASK_BYTES", 0)
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = {
        field.name: F.pmod(F.hash("id", F.lit(field.name)), 2)
        for field in EQUIPMENT_METRICS.dimensions
    }
    df = spark.range(0, 12_000, 1, 8).withColumns(
        columns | {"manufacturer": F.expr("IF(id % 3 = 0, 0, id % 200)")}
    )
    result = EQUIPMENT_METRICS.by_each(
        lambda _: df, measures=["total_assets", "distinct_manufacturers"]
    )
    distinct_pair_count = sum(row.distinct_manufacturers for row in result.collect())
    assert count_shuffled_rows(result) < df.count() + 2 * distinct_pair_count
    assert "AQEShuffleRead skewed" in get_executed_plan(result)


def test_work_order_deduplication_keeps_most_advanced_status(spark):
    rows = [
        ("W1", "Open", "Z"),
        ("W1", "Completed", None),
        ("W1", "Cancelled", "Z"),
        ("W1", "completed", "Z"),
    ]
    rows += [("W2", None, "B"), ("W2", "On Hold", "A"), ("W2", "On Hold", None)]
    orders = table(
        spark,
        "work_orders",
        [dict(zip(("work_order_id", "status", "asset_id"), row)) for row in rows],
    )
    assert collect_as_dict(current_orders(orders), "work_order_id", "status") == {
        "W1": "Completed",
        "W2": None,
    }


def test_validate_feeds_reports_duplicates_key_conflicts_and_orphans(spark):
    feeds = {
        "facilities": [{"facility_id": "F"}] * 3,
        "equipment_inventory": [
            make_asset("A"),
            make_asset("A", facility_id=None),
            make_asset("A", facility_id=None),
            make_asset("B"),
        ],
        "work_orders": [
            {"work_order_id": "W", "asset_id": "a"},
            {"work_order_id": "V", "asset_id": "A"},
        ],
        "manufacturer_contracts": [],
    }
    violations = validate_feeds(
        {name: table(spark, name, rows) for name, rows in feeds.items()}
    )
    assert sorted(map(tuple, violations.collect())) == [
        ("equipment_inventory", "A", "conflicting_key", 2),
        ("equipment_inventory", "A", "repeated_row", 1),
        ("equipment_inventory", "A", "unknown_facility", 2),
        ("facilities", "F", "repeated_row", 2),
        ("work_orders", "W", "unknown_asset", 1),
    ]


def timestamp_at_day(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2026, 1, 1, tzinfo=UTC) + timedelta(day_offset)
    )


def make_price_record(start_day, end_day, amount, sku="S"):
    period = {
        "price_start_time": timestamp_at_day(start_day),
        "price_end_time": timestamp_at_day(end_day),
    }
    return {
        "sku_name": sku,
        "cloud": "C",
        **period,
        "pricing": amount and {"default": Decimal(amount)},
    }


def make_usage_record(day_offset, quantity="1", sku="S", workload="W"):
    time_fields = {
        "usage_start_time": timestamp_at_day(day_offset),
        "usage_date": timestamp_at_day(day_offset).date(),
    }
    usage_fields = {
        "usage_quantity": Decimal(quantity),
        "usage_metadata": {"dlt_pipeline_id": workload},
    }
    return {"sku_name": sku, "cloud": "C", **time_fields, **usage_fields}


def test_daily_cost_preserves_unpriced_usage_and_decimal_precision(spark):
    usage = [
        make_usage_record(-1, sku="old"),
        make_usage_record(0, sku="free"),
        make_usage_record(5, "1", "twice"),
        make_usage_record(5, "0.4999", "fine"),
    ]
    usage += [
        make_usage_record(5, "0.0001", "tiny"),
        make_usage_record(5, sku="foreign", workload="X"),
    ]
    prices = [
        make_price_record(0, 1, "9", "free"),
        make_price_record(0, None, "2", "twice"),
        make_price_record(1, None, "3", "twice"),
    ]
    prices += [
        make_price_record(0, None, "0.01", "fine"),
        make_price_record(0, None, "49.9999", "tiny"),
    ]
    tables = table(spark, "billing_usage", usage), table(spark, "list_prices", prices)
    result = collect_as_dict(
        billing.daily_cost(*tables, "W", timestamp_at_day(90).date()),
        "sku_name",
        "estimated_cost_usd",
    )
    assert result == {"free": 0, "twice": 5, "fine": 0, "tiny": 0}


def test_monthly_cost_handles_gaps_and_overlaps_in_price_periods(spark):
    prices = [
        make_price_record(1, 10, "1"),
        make_price_record(3, 5, "2"),
        make_price_record(3, 4, "3"),
        make_price_record(3, 5, None),
        make_price_record(7, 8, None),
    ]
    prices += [make_price_record(12, None, "4"), make_price_record(14, 13, "9")]
    expected = {0: 0, 1: 1, 3: 3, 4: 2, 5: 1, 7: 0, 8: 1, 10: 0, 12: 4, 14: 4, 400: 4}
    usage = table(
        spark,
        "billing_usage",
        [make_usage_record(day, workload=str(day)) for day in expected],
    )
    result = billing.monthly_cost(usage, table(spark, "list_prices", prices))
    assert collect_as_dict(result, "workload_id", "cost_usd") == {
        str(day): cost for day, cost in expected.items()
    }
    assert result.filter("(cost_usd = 0) != (unpriced_rows = 1)").isEmpty()


def test_usage_with_null_start_time_or_unlisted_sku_counts_as_unpriced(spark):
    usage = table(
        spark,
        "billing_usage",
        [
            make_usage_record(2),
            make_usage_record(2) | {"usage_start_time": None},
            make_usage_record(2, sku="unlisted"),
        ],
    )
    result = billing.monthly_cost(
        usage, table(spark, "list_prices", [make_price_record(1, None, "3")])
    )
    totals = {
        row.sku_name: (row.total_quantity, row.cost_usd, row.unpriced_rows)
        for row in result.collect()
    }
    assert totals == {"S": (2, 3, 1), "unlisted": (1, 0, 1)}
