"""Data quality checks: named row-level rules, plus key uniqueness and foreign keys that the feeds do not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.relational import lookup_join, union_all

Rules = Mapping[str, Column | str]

ALL_RULES = "all"

# Child feed -> (problem to report, foreign key column, parent feed).
FEED_FOREIGN_KEYS = {
    "equipment_inventory": ("unknown_facility", "facility_id", "facilities"),
    "work_orders": ("unknown_asset", "asset_id", "equipment_inventory"),
}


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. A rule that evaluates to null counts as a failure."""
    return df.filter(_build_rule_conditions(rules)[ALL_RULES])


def enforce_rules(df: DataFrame, rules: Rules, observation="broken_rules") -> DataFrame:
    """Apply ``filter_valid_rows`` and record per-rule and overall failed row counts as observed metrics.

    Streaming queries report the counts in their progress; for a batch, pass a ``pyspark.sql.Observation``.
    """
    failure_counts = [
        F.count_if(~is_valid).alias(name)
        for name, is_valid in _build_rule_conditions(rules).items()
    ]
    return filter_valid_rows(df.observe(observation, *failure_counts), rules)


def build_rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Count passing and failing rows for each rule and for all rules combined, in a single scan."""
    rule_stats = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(is_valid).alias("passed"),
            F.count_if(~is_valid).alias("failed"),
        )
        for name, is_valid in _build_rule_conditions(rules).items()
    ]
    return df.agg(F.array(*rule_stats).alias("lines")).select(F.inline("lines"))


def count_record_versions(
    df: DataFrame, columns: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Count total and distinct rows per ``record_key`` (the first of ``columns``).

    Each keyword argument adds a column that counts the rows matching its condition.
    """
    counts = {"row_count": F.lit(True), **extra_counts}
    versions = df.groupBy(*columns).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()]
    )
    return versions.groupBy(F.col(columns[0]).alias("record_key")).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("version_count"),
        *[F.sum(name).alias(name) for name in extra_counts],
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find keys with exact duplicate rows (``repeated_row``) or conflicting values (``conflicting_key``)."""
    duplicate_counts = count_record_versions(df, df.columns).selectExpr(
        "record_key",
        "row_count - version_count AS repeated_row",
        "IF(version_count > 1, version_count, 0) AS conflicting_key",
    )
    return duplicate_counts.unpivot("record_key", None, "problem", "row_count").filter(
        "row_count > 0"
    )


def find_orphan_records(
    df: DataFrame, foreign_key: str, parent: DataFrame
) -> DataFrame:
    """Count the rows per record key whose ``foreign_key`` is null or missing from ``parent``."""
    references = df.select(F.col(df.columns[0]).alias("record_key"), foreign_key)
    orphans = lookup_join(
        references, parent.select(foreign_key).distinct(), [foreign_key], "left_anti"
    )
    return orphans.groupBy("record_key").agg(F.count("*").alias("row_count"))


def validate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report records that would fan out or be silently dropped in the asset views, by feed and problem."""
    violations = [
        find_duplicate_keys(df).withColumn("feed", F.lit(name))
        for name, df in feeds.items()
    ]
    for name, (problem, foreign_key, parent_feed) in FEED_FOREIGN_KEYS.items():
        orphans = find_orphan_records(feeds[name], foreign_key, feeds[parent_feed])
        violations.append(
            orphans.withColumns({"feed": F.lit(name), "problem": F.lit(problem)})
        )
    return union_all(violations).select("feed", "record_key", "problem", "row_count")


def _build_rule_conditions(rules: Rules) -> dict[str, Column]:
    if ALL_RULES in rules:
        raise ValueError(f"The rule name {ALL_RULES!r} stands for all rules together")
    conditions = {
        name: (F.expr(rule) if isinstance(rule, str) else rule).eqNullSafe(True)
        for name, rule in rules.items()
    }
    return {**conditions, ALL_RULES: reduce(and_, conditions.values(), F.lit(True))}
