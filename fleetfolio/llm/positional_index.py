"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in search engines: each segment covers a few megabytes of text and has
one row of ascending positions per term. Building it needs no shuffle, and even the most frequent term's posting
list is evenly distributed. An extra metadata row per segment, with a null term, stores its document offsets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetfolio.llm.batches import (
    TokenizedTexts,
    bounded_slices,
    byte_lengths,
    sizes_to_offsets,
    split_words,
)
from fleetfolio.llm.phrases import Phrases, PostingLists
from fleetfolio.llm.rows import document_key, whole_text
from fleetfolio.operators.relational import lookup_join
from fleetfolio.sources.scratch import ScratchSpace, materialize, materialize_at

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
SEGMENT_BYTES = 2**23
QUERY_BLOCK_BYTES = 2**21
ROW_BYTES = 32

KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "positions": pa.list_(pa.int32()),
        "documents": pa.list_(pa.struct({"key": KEY_TYPE, "n_words": pa.int64()})),
    }
)
# Query items are indexed the same way as documents, in blocks.
ITEM_POSTINGS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "term": pa.string(),
        "item_positions": pa.list_(pa.int32()),
        "items": pa.list_(pa.struct({"key": pa.string(), "n_words": pa.int64()})),
    }
)
MATCHES_SCHEMA = pa.schema(
    {
        "key": KEY_TYPE,
        "item_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "exact": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings that can be searched repeatedly without reading the source text."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> Self:
        """Index every word of every row and write the postings to the new directory ``path``.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
        """

        def index_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in bounded_slices(
                    byte_lengths(batch["text"]), segment_bytes
                ):
                    yield from _build_segment(batch[row_slice], POSTINGS_SCHEMA)

        keyed_docs = docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            document_key().alias("key"),
            "text",
        )
        return cls(
            materialize_at(
                keyed_docs.mapInArrow(
                    index_segments, from_arrow_schema(POSTINGS_SCHEMA)
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(from_arrow_schema(POSTINGS_SCHEMA)).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``key`` (``doc_id`` and text hash) and ``n_words`` of each indexed row."""
        return self.postings.select(F.inline("documents"))

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of ``window`` consecutive words from each item's ``text``; shorter items must match in full.

        The words must appear in order, with at most ``slop`` intervening words. Returns the document ``key``,
        ``item_id`` as a string, the word offsets ``start`` and ``end`` (exclusive), and whether the match is
        ``exact`` (has no intervening words). Overlapping matches of the same item and match type are merged.
        Items without words match nothing. Items are indexed on the executors in blocks of ``block_bytes``,
        so there is no limit on their number.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be at least 1 and slop at least 0")

        def index_item_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in bounded_slices(batch["size"].to_numpy(), block_bytes):
                    yield from _build_segment(batch[row_slice], ITEM_POSTINGS_SCHEMA)

        def search_segment(table: pa.Table) -> pa.Table:
            return _search_segment(table, window, slop)

        texts = items.select(
            F.col("item_id").cast("string").alias("key"),
            whole_text("text").alias("text"),
        )
        row_size = (
            ROW_BYTES + F.zeroifnull(F.octet_length("key")) + F.octet_length("text")
        )
        with ScratchSpace(items.sparkSession, "items") as scratch:
            texts = scratch.store(texts.withColumn("size", row_size)).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
            # Real terms are never empty, so the empty string is a safe join key for the segment and block metadata rows.
            item_postings = texts.mapInArrow(
                index_item_blocks, from_arrow_schema(ITEM_POSTINGS_SCHEMA)
            ).fillna({"term": ""})
            should_broadcast = (
                texts.agg(F.zeroifnull(F.sum("size"))).first()[0] <= block_bytes
            )
            postings = self.postings.fillna({"term": ""})
            joined = lookup_join(
                postings,
                F.broadcast(item_postings) if should_broadcast else item_postings,
                ["term"],
                "inner",
            )
            grouped = joined.drop("term").groupBy("segment", "block")
            return materialize(
                grouped.applyInArrow(search_segment, from_arrow_schema(MATCHES_SCHEMA)),
                "matches",
            )


def _build_segment(docs: pa.RecordBatch, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield a segment's postings, followed by its metadata row. The segment ID is its first row number."""
    words = split_words(docs["text"], SEPARATORS)
    segment_id = docs["row_no"][0]
    n_terms = len(words.vocabulary)
    positions_by_term = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    posting_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(words.codes)), positions_by_term.astype(np.int32)
    )
    yield pa.record_batch(
        [
            pa.repeat(segment_id, n_terms),
            words.vocabulary,
            posting_lists,
            pa.nulls(n_terms),
        ],
        schema=schema,
    )

    documents = pa.StructArray.from_arrays(
        [docs["key"], np.diff(words.starts)], ["key", "n_words"]
    )
    document_list = pa.ListArray.from_arrays([0, len(documents)], documents)
    yield pa.record_batch(
        [[segment_id], [None], [words.starts], document_list], schema=schema
    )


def _reconstruct_item_words(
    positions: pa.ListArray, starts: np.ndarray
) -> TokenizedTexts:
    """Rebuild the items' words, encoded by their list's index in ``positions``. Words with no list share the last code."""
    codes = np.full(starts[-1], len(positions), np.int32)
    codes[positions.flatten().to_numpy()] = np.repeat(
        np.arange(len(positions)), positions.value_lengths().to_numpy()
    )
    return TokenizedTexts(pa.nulls(len(positions) + 1), codes, starts)


def _search_segment(table: pa.Table, window: int, slop: int) -> pa.Table:
    """Search one segment for one block of items, given their shared terms' posting lists and the joined metadata row."""
    terms = table.filter(table["documents"].is_null())
    metadata = table.filter(table["documents"].is_valid())
    doc_starts, item_starts = (
        metadata[name][0].values.to_numpy() for name in ("positions", "item_positions")
    )
    item_ids = metadata["items"][0].values.field("key")
    phrases = Phrases.of(
        _reconstruct_item_words(terms["item_positions"].combine_chunks(), item_starts),
        window,
    )
    posting_lists = PostingLists(
        np.arange(len(terms)),
        terms["positions"].combine_chunks(),
        phrases.n_terms,
        doc_starts,
    )
    item_idx, exact, start, end = phrases.matches(posting_lists, slop)
    doc_idx = posting_lists.document_at(start)
    keys = metadata["documents"][0].values.field("key").take(doc_idx)
    columns = [
        keys,
        item_ids.take(item_idx),
        start - doc_starts[doc_idx],
        end - doc_starts[doc_idx],
        exact,
    ]
    return pa.table(columns, schema=MATCHES_SCHEMA)
