"""General-purpose joins and reductions that handle skew, so that a hot key does not overload a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTER_BUCKETS = 2**20
BROADCAST_ROWS = 2**19


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` so that adaptive query execution (AQE) can always split hot keys.

    Spark broadcasts the lookup if its measured size is small. Otherwise it splits skewed partitions,
    but only if both sides come directly from a shuffle and no later step relies on their partitioning.
    An aggregated lookup, or a downstream group-by on the join key, silently disables this. Adding a
    derived join key forces dedicated shuffles for the join, which avoids both cases.

    ``condition`` is a join predicate on the other columns, so a left join keeps fact rows that fail it.
    """
    shuffle_key = F.hash(F.col(keys[0]).cast("string"))
    left, right = (
        side.withColumn("_own_shuffle", shuffle_key) for side in (facts, lookup)
    )
    if condition is None:
        return left.join(right, [*keys, "_own_shuffle"], how).drop("_own_shuffle")
    aliases = {key: f"_lookup_{key}" for key in (*keys, "_own_shuffle")}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, condition], how
    ).drop("_own_shuffle", *aliases.values())


def prefilter_by_key_hash(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` occurs in ``other``, without shuffling ``rows``. False positives are possible.

    Only hash bucket ids are broadcast, which caps the broadcast at ``FILTER_BUCKETS`` integers.
    """
    bucket = F.pmod(F.hash(key), FILTER_BUCKETS)
    other_buckets = F.broadcast(other.select(bucket.alias("_bucket")).distinct())
    return rows.join(other_buckets, bucket == F.col("_bucket"), "left_semi")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``BROADCAST_ROWS``.

    Expects a materialized DataFrame with narrow, fixed-width rows.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by descending ``order_by``, with nulls last and strings compared by code point.

    Spark plans this as a group limit on both sides of the shuffle, so each task sends at most one row per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def compute_change_feed(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Compute the change feed between two snapshots of a table with unique, non-null keys.

    Returns the key, ``change_type`` (insert, update or delete), and the row as the structs ``old`` and
    ``new``. A row counts as updated if any of ``compare_cols`` differs under null-safe equality.
    """
    before, after = (
        snapshot.select(key, F.struct(*snapshot.drop(key).columns).alias(name))
        for name, snapshot in (("old", old), ("new", new))
    )
    is_unchanged = reduce(
        and_,
        [F.col("old")[name].eqNullSafe(F.col("new")[name]) for name in compare_cols],
        F.lit(True),
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(~is_unchanged, "update")
    )
    changes = before.join(after, key, "full").select(
        key, change_type.alias("change_type"), "old", "new"
    )
    return changes.filter(F.isnotnull("change_type"))


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining it into every downstream filter."""
    return rows.withColumn(name, F.explode(F.array(value)))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    return rows.join(
        other_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )
