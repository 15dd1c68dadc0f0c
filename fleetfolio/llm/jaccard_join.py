"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token combinations.

1. Count shingle frequencies across the corpus and build each set's signatures from its rarest shingles:
   single tokens if they are rare, or combinations of two or three from an extended prefix if they are frequent.
2. Deduplicate identical sets to one representative document. Documents that share a signature are candidates.
3. Verify each candidate against one leader, which resolves most near-duplicate groups in linear time.
4. Verify candidates that are still in different groups, one pair of chunks at a time. A chunk (``pack``) holds a
   bounded number of related sets. Each task returns only a spanning forest, so document pairs are never enumerated.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.buckets import (
    largest_bucket_leaders,
    cross_group_pairs,
    with_heads,
    with_leaders,
)
from fleetfolio.llm.rows import pack_rows, unpack_rows
from fleetfolio.llm.shingle_profiles import shingle_profiles
from fleetfolio.llm.shingles import spanning_links
from fleetfolio.operators.components import connected_components
from fleetfolio.operators.relational import (
    broadcast_if_small,
    get_top_row_per_key,
    lookup_join,
)
from fleetfolio.sources.scratch import ScratchSpace, materialize

# Target chunk size in tokens, and the fixed overhead added to each set's token count.
PACK_TOKENS = 2**18
SET_TOKENS = 2**8


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) per document.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. Two documents are connected if the Jaccard
    similarity of their shingle sets is at least ``threshold``. A text shorter than ``shingle_words`` yields
    one shingle; a null or blank text yields none and matches nothing. Texts are never truncated.
    Rows with the same id form one document with the union of their sets. Rows with a null id are dropped.

    Each task processes ``block_bytes`` of text at a time and needs about 40 times that in memory. Larger blocks
    store the shingle counts of a large corpus more compactly; the block size does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        profiles = scratch.store(
            shingle_profiles(docs, shingle_words, exact_threshold, block_bytes)
        )
        components = _cluster_sets(
            profiles.filter(F.isnotnull("mean_level")), exact_threshold, scratch
        )
        representatives = (
            profiles.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"))
        )
        members = lookup_join(
            profiles, representatives.join(components, "node", "left"), ["digest"]
        )
        component_id = F.coalesce("component", "node", "doc_id").alias("component_id")
        return materialize(
            members.select("doc_id", "n_shingles", component_id), "jaccard-components"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component found by ``jaccard_components``.

    Rows with the same id are deduplicated to one whose text sorts last. All rows with a null id are kept.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    rows = pack_rows(docs, doc_id=F.col("doc_id").cast("long"))
    retained = rows.filter(F.isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return unpack_rows(
        get_top_row_per_key(retained, ["doc_id"], ["row.text"]).unionByName(
            rows.filter(F.isnull("doc_id"))
        )
    )


def _cluster_sets(
    profiles: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Compute connected components of the distinct shingle sets, using each set's minimum ``doc_id`` as ``node``."""
    profiles = profiles.withColumnsRenamed(
        {"doc_id": "node", "mean_level": "typicality"}
    )
    unique_sets = get_top_row_per_key(profiles, ["digest"], [F.bitwise_not("node")])
    postings = unique_sets.select(
        "node",
        "n_shingles",
        "typicality",
        F.explode("signatures").alias("bucket", "reach"),
    )
    postings = scratch.store(with_leaders(scratch.store(postings)))
    candidates = scratch.store(largest_bucket_leaders(postings, "n_shingles"))

    def find_edges(assignments: DataFrame) -> DataFrame:
        return scratch.store(
            _verify_tiles(scratch.store(assignments), profiles, threshold)
        )

    leader_edges = find_edges(_leader_tiles(candidates))
    chunks = scratch.store(
        _split_into_chunks(
            scratch.store(_with_candidate_groups(with_heads(candidates, leader_edges)))
        )
    )
    return connected_components(
        leader_edges.union(find_edges(_remaining_tiles(postings, chunks, scratch)))
    )


def _leader_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that compare each chunk of followers (side 0) with their leader (side 1)."""
    followers = _split_into_chunks(
        candidates.filter("node != leader").withColumn("circle", F.col("leader"))
    )
    leaders = followers.select("pack", F.col("pack.circle").alias("node")).distinct()
    return followers.selectExpr("pack AS tile", "0 AS side", "node").union(
        leaders.selectExpr("pack", "1", "node")
    )


def _with_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Add the group key ``circle``, shared by sets linked to the same head or that failed to match the same leader."""
    is_linked = F.expr("head IS NOT NULL OR node = leader").alias("linked")
    return candidates.withColumn(
        "circle", F.struct(F.coalesce("head", "leader").alias("head"), is_linked)
    )


def _split_into_chunks(members: DataFrame) -> DataFrame:
    """Assign each ``node`` by hash to a bounded-size chunk (``pack``) of its group (``circle``)."""
    n_chunks = F.ceil(F.sum(F.col("n_shingles") + SET_TOKENS) / PACK_TOKENS).alias(
        "n_parts"
    )
    with_chunk_counts = lookup_join(
        members, members.groupBy("circle").agg(n_chunks), ["circle"], "inner"
    )
    chunk_index = F.pmod(F.xxhash64("node"), "n_parts").alias("part")
    return with_chunk_counts.select(
        "node", F.struct("circle", chunk_index).alias("pack")
    )


def _remaining_tiles(
    postings: DataFrame, chunks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles for pairs of chunks that share a signature and are not yet known to be connected."""
    by_chunk = postings.join(chunks, "node").groupBy("bucket", "pack")
    bounds = scratch.store(
        by_chunk.agg(F.min("n_shingles").alias("least"), F.max("reach").alias("reach"))
    )
    group_key = F.struct(
        "pack.circle", F.expr("IF(pack.circle.linked, 0, pack.part) AS part")
    )
    members = bounds.select(
        "bucket",
        group_key.alias("group"),
        F.struct("pack", "least", "reach").alias("member"),
    )
    pairs = cross_group_pairs(members).filter(
        "one.reach >= other.least AND other.reach >= one.least"
    )
    self_pairs = chunks.filter("NOT pack.circle.linked").selectExpr("array(pack, pack)")
    tiles = (
        pairs.selectExpr("sort_array(array(one.pack, other.pack)) AS tile")
        .union(self_pairs)
        .distinct()
    )
    sides = tiles.select("tile", F.posexplode("tile").alias("side", "pack"))
    return lookup_join(sides, chunks, ["pack"], "inner").select("tile", "side", "node")


def _verify_tiles(
    assignments: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return spanning edges that connect similar sets between side 0 and side 1 of each ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets_by_side = ({}, {})
        for side, node, tokens in zip(
            *(tile[name].to_pylist() for name in ("side", "node", "tokens"))
        ):
            sets_by_side[side][node] = np.frombuffer(tokens, np.uint64)
        edges = np.array(
            list(spanning_links(*sets_by_side, threshold)), np.int64
        ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    with_tokens = lookup_join(
        broadcast_if_small(assignments),
        profiles.select("node", "tokens"),
        ["node"],
        "inner",
    )
    tiles = with_tokens.withColumn("tile", F.col("tile").cast("string")).groupBy("tile")
    return tiles.applyInArrow(verify_tile, "one long, other long")
