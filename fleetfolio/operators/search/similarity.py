"""Exact nearest neighbour search by cosine similarity.

Queries and candidates both need an ``embedding`` column. Each task computes scores by matrix multiplication
and emits only the top-k candidates per query, so the full cross join is never materialized as rows.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetfolio.functions.top_matches import (
    SearchSpec,
    top_k_matches,
    top_k_over_batches,
)
from fleetfolio.functions.vectors import is_finite_nonzero
from fleetfolio.operators.relational import lookup_join
from fleetfolio.session import checkpoint_dataframe

# Queries are broadcast only up to this many rows and bytes.
BROADCAST_ROWS = 8192
BROADCAST_BYTES = 128 * 2**20

# Above those limits, a task holds one tile with about this many rows from each side.
TILE_ROWS = 8192


def select_valid_embeddings(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``embedding`` from rows with a finite, nonzero vector, as cosine similarity requires."""
    return df.select(*dict.fromkeys([*columns, "embedding"])).filter(
        is_finite_nonzero("embedding")
    )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    spec: SearchSpec,
    broadcast_rows: int = BROADCAST_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top-k candidates with ``rank`` and ``score`` (cosine similarity to nine decimals).

    A small query table is broadcast, which avoids shuffling the candidates. A larger one is
    compared with the candidates tile by tile.
    """
    queries = select_valid_embeddings(queries, *spec.query_columns)
    candidates = select_valid_embeddings(candidates, *spec.candidate_columns)
    collected_queries = queries.limit(broadcast_rows + 1).toArrow()
    if (
        collected_queries.num_rows <= broadcast_rows
        and collected_queries.nbytes <= BROADCAST_BYTES
    ):
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            collected_queries
        )
        schema = _build_match_schema(queries, candidates, spec)
        matches = candidates.mapInArrow(
            lambda batches: top_k_over_batches(broadcast_queries.value, batches, spec),
            schema,
        )
        return _rank_top_matches(matches, spec)

    queries = checkpoint_dataframe(queries)
    candidates = checkpoint_dataframe(candidates)
    row_counts = {"query_tiles": queries.count(), "candidate_tiles": candidates.count()}
    tile_counts = {
        name: F.lit(max(1, math.ceil(count / tile_rows)))
        for name, count in row_counts.items()
    }
    return _search_tiles(
        queries.withColumns(tile_counts),
        candidates.withColumns(tile_counts),
        spec,
        within=[],
    )


def find_nearest_neighbours_by_group(
    queries: DataFrame,
    candidates: DataFrame,
    spec: SearchSpec,
    within: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``find_nearest_neighbours``, but restricted to candidates that match the query on the ``within`` columns.

    Each group is split into tiles according to its size. Both inputs are scanned twice.
    """
    queries = select_valid_embeddings(queries, *spec.query_columns, *within)
    candidates = select_valid_embeddings(candidates, *spec.candidate_columns, *within)
    tiles_per_group = F.ceil(F.count("*") / tile_rows).cast("int")
    query_tile_counts = queries.groupBy(*within).agg(
        tiles_per_group.alias("query_tiles")
    )
    tile_counts = query_tile_counts.join(
        candidates.groupBy(*within).agg(tiles_per_group.alias("candidate_tiles")),
        list(within),
    )
    # Outer joins prevent the vectors from being broadcast. Groups missing from either side get no tiles.
    return _search_tiles(
        lookup_join(queries, tile_counts, within),
        lookup_join(candidates, tile_counts, within),
        spec,
        within,
    )


def _search_tiles(
    queries: DataFrame, candidates: DataFrame, spec: SearchSpec, within: Sequence[str]
) -> DataFrame:
    """Run a tiled search. Both inputs need their group's ``query_tiles`` and ``candidate_tiles`` counts.

    Each side is hash-partitioned into its own tiles and replicated across the other side's, so every
    query-candidate pair is compared exactly once, in a cogroup of bounded size.
    """

    def group_by_tile(
        df: DataFrame, key_columns: Sequence[str], side: str, other_side: str
    ) -> GroupedData:
        tiled_df = df.withColumn(
            f"{side}_tile",
            F.pmod(F.xxhash64(*key_columns), f"{side}_tiles").cast("int"),
        )
        replicated_df = tiled_df.withColumn(
            f"{other_side}_tile",
            F.expr(f"explode(sequence(0, {other_side}_tiles - 1))"),
        )
        # toDF assigns new attribute IDs, avoiding ambiguous columns when a table is searched against itself.
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            *within, "query_tile", "candidate_tile"
        )

    def match_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return top_k_matches(query_tile, candidate_tile, spec)

    grouped_queries = group_by_tile(queries, [spec.query_key], "query", "candidate")
    grouped_candidates = group_by_tile(
        candidates, spec.candidate_key, "candidate", "query"
    )
    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        match_tile, _build_match_schema(queries, candidates, spec)
    )
    return _rank_top_matches(matches, spec)


def _rank_top_matches(matches: DataFrame, spec: SearchSpec) -> DataFrame:
    """Merge per-task matches into the global top-k for each query. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy(spec.query_key).orderBy(
        F.desc("score"), *spec.candidate_key
    )
    ranked_df = matches.select(
        spec.query_key,
        F.row_number().over(rank_window).alias("rank"),
        "score",
        *spec.reported,
    )
    return ranked_df.filter(F.col("rank") <= spec.k)


def _build_match_schema(
    queries: DataFrame, candidates: DataFrame, spec: SearchSpec
) -> StructType:
    candidate_fields = [candidates.schema[name] for name in spec.reported]
    return StructType([queries.schema[spec.query_key], *candidate_fields]).add(
        "score", "double"
    )
