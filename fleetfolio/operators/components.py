"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, and no step collects a node's
full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.relational import lookup_join
from fleetfolio.sources.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``component``, the smallest reachable node ID.

    Component roots (the smallest nodes themselves) and isolated nodes are omitted.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    with ScratchSpace(edges.sparkSession, "links") as scratch:
        current_edges = scratch.store(oriented_edges.filter("high != low").distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.store(
                _small_star(scratch.store(_large_star(current_edges)))
            )
        return materialize(
            current_edges.selectExpr("high AS node", "low AS component"), "components"
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    violation_flags = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND max(is_high) = 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
