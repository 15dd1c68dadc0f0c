"""Compute corpus-wide shingle frequencies and build each document's prefix signatures in frequency order.

Documents are hash-partitioned into blocks. Each block sends its packed partial counts to the shards that own the
tokens; each shard sums them and returns a one-byte frequency level per token. This pre-aggregation limits skew: even
a shingle found in a third of the corpus reaches its shard only once per block. A typical document's prefix tokens
occur nowhere else, so it needs no signature and is pruned from the rest of the join.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetfolio.llm.batches import byte_lengths, sizes_to_offsets
from fleetfolio.llm.rows import whole_text
from fleetfolio.llm.shingles import prefix_signatures, shingle_sets
from fleetfolio.session import get_shuffle_partitions

BLOCKS_PER_SHARD = 2
ROW_BYTES = 64
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "mean_level": pa.float32(),
        "tokens": pa.binary(),
        "signatures": pa.map_(pa.int64(), pa.int64()),
    }
)


def shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``n_shingles`` and a ``digest`` for each non-null ``doc_id``. Identical shingle sets share a digest.

    For each set that may have a match, the document with the lowest ID also gets the ``mean_level`` of its tokens,
    the packed ``tokens``, and its ``signatures`` with their maximum candidate sizes. Its duplicates in other blocks
    may get these too.
    """
    docs = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text"
    )
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    n_blocks = max(
        total_bytes // block_bytes + 1, get_shuffle_partitions(docs.sparkSession)
    )
    n_shards = n_blocks // BLOCKS_PER_SHARD + 1

    def group_by_block():
        block_id = F.pmod(F.xxhash64("doc_id"), n_blocks)
        return docs.withColumns(
            {"text": whole_text("text"), "block": block_id}
        ).groupBy("block")

    partial_counts = group_by_block().applyInArrow(
        lambda block: _block_counts(block, shingle_words, n_shards),
        "shard long, sender long, slots binary, counts binary",
    )
    levels = partial_counts.groupBy("shard").applyInArrow(
        _shard_frequency_levels, "shard long, sender long, levels binary"
    )
    return (
        group_by_block()
        .cogroup(levels.groupBy("sender"))
        .applyInArrow(
            lambda block, shard_levels: _build_block_profiles(
                block, shard_levels, shingle_words, n_shards, threshold
            ),
            from_arrow_schema(PROFILE_SCHEMA),
        )
    )


def _counter_keys(token_sets: dict[int, np.ndarray], n_shards: int) -> np.ndarray:
    """Return a counter key for each token, with its shard in the upper 32 bits and a slot in the lower 32.

    Slot collisions overestimate a token's frequency, but equally for all documents, so no match is lost.
    """
    tokens = np.concatenate(list(token_sets.values()))
    return ((tokens >> 32) % n_shards) << 32 | tokens & 0xFFFFFFFF


def _block_counts(block: pa.Table, shingle_words: int, n_shards: int) -> pa.Table:
    keys, counts = np.unique(
        _counter_keys(shingle_sets(block, shingle_words), n_shards), return_counts=True
    )
    shards, lengths = np.unique(keys >> 32, return_counts=True)
    return pa.table(
        {
            "shard": shards.astype(np.int64),
            "sender": np.full(len(shards), block["block"][0].as_py()),
            "slots": _pieces(keys.astype(np.uint32), lengths),
            "counts": _pieces(np.minimum(counts, 2**16 - 1).astype(np.uint16), lengths),
        }
    )


def _shard_frequency_levels(sent: pa.Table) -> pa.Table:
    _, slot_idx = np.unique(_joined(sent["slots"], np.uint32), return_inverse=True)
    levels = np.ceil(
        np.log2(np.bincount(slot_idx, _joined(sent["counts"], np.uint16)))
    ).astype(np.uint8)
    packed_levels = _pieces(levels[slot_idx], byte_lengths(sent["slots"]) // 4)
    return sent.select(["shard", "sender"]).append_column("levels", packed_levels)


def _build_block_profiles(
    block: pa.Table,
    shard_levels: pa.Table,
    shingle_words: int,
    n_shards: int,
    threshold: Fraction,
) -> pa.Table:
    token_sets = shingle_sets(block, shingle_words)
    _, counter_idx = np.unique(_counter_keys(token_sets, n_shards), return_inverse=True)
    all_levels = _joined(shard_levels.sort_by("shard")["levels"], np.uint8)[counter_idx]
    offsets = sizes_to_offsets([len(tokens) for tokens in token_sets.values()])

    profiles, seen_digests = [], set()
    for (doc_id, tokens), levels in zip(
        token_sets.items(), np.split(all_levels, offsets[1:])
    ):
        digest = hashlib.sha256(tokens).digest()[:16]
        profile = {"doc_id": doc_id, "n_shingles": len(tokens), "digest": digest}
        if digest not in seen_digests and (
            signatures := prefix_signatures(tokens, levels, threshold)
        ):
            profile |= {
                "mean_level": levels.mean(),
                "tokens": tokens.tobytes(),
                "signatures": signatures,
            }
        seen_digests.add(digest)
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, PROFILE_SCHEMA)


def _pieces(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive chunks of the given ``lengths`` and pack each into one binary value."""
    offsets = (sizes_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _joined(chunks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_numpy()), dtype)
