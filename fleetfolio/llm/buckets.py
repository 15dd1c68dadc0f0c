"""Find connected components within candidate buckets without an all-pairs comparison.

Buckets can be heavily skewed: near-duplicates of one text may make up a third of a corpus. The near-duplicate
operators therefore first compare each member with a single leader, which merges most of such a bucket into one
group. They then compare the pairs that are still in different groups. No edge that could change a group is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.relational import lookup_join


def with_leaders(postings: DataFrame) -> DataFrame:
    """Add ``bucket_size`` and ``leader`` to each (``node``, ``bucket``) posting, dropping singleton buckets.

    The leader is the node with the highest ``typicality``, which should be near the centre of a near-duplicate cluster.
    """
    leader = F.max(F.struct("typicality", "node"))["node"].alias("leader")
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("bucket_size"), leader
    )
    return lookup_join(
        postings, bucket_stats.filter("bucket_size > 1"), ["bucket"], "inner"
    )


def largest_bucket_leaders(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``node``, with its ``extra_cols`` and the ``leader`` of its largest bucket."""
    return postings.groupBy("node", *extra_cols).agg(
        F.max(F.struct("bucket_size", "leader"))["leader"].alias("leader")
    )


def with_heads(df: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Add the ``head`` reached from each ``node`` in at most two follower-to-leader hops.

    ``leader_edges`` holds the verified (follower, leader) pairs. Nodes without a leader get null.
    """
    paths = lookup_join(
        leader_edges.toDF("node", "leader"),
        leader_edges.toDF("leader", "head"),
        ["leader"],
    )
    return df.join(
        paths.select("node", F.coalesce("head", "leader").alias("head")), "node", "left"
    )


def cross_group_pairs(members: DataFrame) -> DataFrame:
    """Return the (``one``, ``other``) pairs of members that share a ``bucket`` but not a ``group``.

    Each pair appears once per bucket. A bucket's largest group is only on one side of the join, so the
    cost scales with the number of pairs returned, and a filter on them is pushed down into the join.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.count("*").alias("n_groups"),
    )
    minority_members = lookup_join(
        members, bucket_stats.filter("n_groups > 1"), ["bucket"], "inner"
    ).filter("group != largest")
    candidates = minority_members.selectExpr(
        "bucket", "largest", "group AS own_group", "member AS one"
    )
    pairs = lookup_join(members, candidates, ["bucket"], "inner").filter(
        "group = largest OR group < own_group"
    )
    return pairs.selectExpr("one", "member AS other")
