"""Compute text and span fingerprints and text similarity using polynomial prefix hashes.

These are row-wise column functions: they require no shuffle and do not affect other columns.
Null is treated as empty text, texts are never truncated, and positions are zero-based code point offsets.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetfolio.llm.alignment import aligned_length
from fleetfolio.llm.batches import bounded_slices, byte_lengths
from fleetfolio.llm.prefix_hashes import PrefixHashes
from fleetfolio.llm.rows import whole_text

MAX_BATCH_BYTES = 2**19
COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "other_fingerprint": pa.string(),
        "common_prefix": pa.int64(),
        "common_suffix": pa.int64(),
        "likeness": pa.float64(),
    }
)


def fingerprint(text: Column | str) -> Column:
    """Return a 24-digit hexadecimal fingerprint. Texts and spans with equal content have the same fingerprint."""
    return _map_prefix_hashes(
        lambda hashes: hashes.fingerprints(hashes.starts, hashes.ends),
        pa.string(),
        [text],
    )


def span_fingerprints(text: Column | str, spans: Column | str) -> Column:
    """Return the fingerprint of each span in an array of (start, exclusive end) structs.

    Spans across a corpus can then be compared, grouped or joined without their text. Spans are clipped to the text
    bounds, and a span that ends before it starts is empty. Null positions are treated as 0 and null arrays as empty.
    """

    def hash_spans(
        hashes: PrefixHashes, spans_by_row: list[np.ndarray]
    ) -> Iterator[list[str]]:
        for text_start, text_end, (start, end) in zip(
            hashes.starts, hashes.ends, spans_by_row
        ):
            start = text_start + start.clip(0, text_end - text_start)
            yield hashes.fingerprints(
                start,
                np.maximum(text_start + end.clip(0, text_end - text_start), start),
            )

    return _map_prefix_hashes(hash_spans, pa.list_(pa.string()), [text], spans)


def common_extensions(
    text: Column | str, other: Column | str, position_pairs: Column | str
) -> Column:
    """Return the longest common extension length for each (``text`` position, ``other`` position) struct in an array.

    Positions are clipped to the text bounds. Null positions are treated as 0 and null arrays as empty.
    """

    def compute_extensions(
        hashes: PrefixHashes, positions_by_row: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        text_starts = hashes.starts.reshape(2, -1, 1)
        text_ends = hashes.ends.reshape(2, -1, 1)
        for row, positions in enumerate(positions_by_row):
            starts = text_starts[:, row] + positions.clip(
                0, text_ends[:, row] - text_starts[:, row]
            )
            yield hashes.extensions(*starts, (text_ends[:, row] - starts).min(axis=0))

    return _map_prefix_hashes(
        compute_extensions, pa.list_(pa.int64()), [text, other], position_pairs
    )


def compare_texts(text: Column | str, other: Column | str) -> Column:
    """Return a struct of ``fingerprint``, ``other_fingerprint``, ``common_prefix``, ``common_suffix`` and ``likeness``.

    The suffix never overlaps the prefix. ``likeness`` is the fraction of the longer text covered by the prefix, the
    suffix and the matching runs between them, realigning after each mismatch. A run needs at least eight code points,
    or as few as two in a narrow gap. The score is 1 if and only if the texts are equal, including when both are empty.
    """

    def compare(hashes: PrefixHashes) -> Iterator[tuple]:
        starts = hashes.starts.reshape(2, -1)
        ends = hashes.ends.reshape(2, -1)
        min_length, max_length = np.sort(ends - starts, axis=0)
        prefix = hashes.extensions(*starts, min_length)
        suffix = hashes.extensions(*ends, min_length - prefix, backward=True)
        middle_ranges = [
            map(range, start.tolist(), end.tolist())
            for start, end in zip(starts + prefix, ends - suffix)
        ]
        aligned_lengths = [
            aligned_length(hashes, left, right) for left, right in zip(*middle_ranges)
        ]
        similarity = np.where(
            max_length,
            (prefix + aligned_lengths + suffix) / np.maximum(max_length, 1),
            1.0,
        )
        return zip(
            *map(hashes.fingerprints, starts, ends),
            prefix.tolist(),
            suffix.tolist(),
            similarity.tolist()
        )

    return _map_prefix_hashes(compare, COMPARISON_TYPE, [text, other])


def _map_prefix_hashes(
    batch_fn: Callable[..., Iterable],
    return_type: pa.DataType,
    texts: list[Column | str],
    pairs: Column | str | None = None,
) -> Column:
    """Apply ``batch_fn`` to size-bounded batches in an Arrow UDF, producing one value per row.

    ``batch_fn`` receives the batch's prefix hashes, with the first column of ``texts`` followed by the second.
    If ``pairs`` is given, it also receives one matrix per row, with one column per pair.
    """
    n_texts = len(texts)

    @F.arrow_udf(from_arrow_type(return_type))
    def run(rows: pa.Array) -> pa.Array:
        columns, values = rows.flatten(), []
        for batch_slice in bounded_slices(
            sum(map(byte_lengths, columns[:n_texts])), MAX_BATCH_BYTES
        ):
            hashes = PrefixHashes(
                [
                    text
                    for column in columns[:n_texts]
                    for text in column[batch_slice].to_pylist()
                ]
            )
            values.extend(
                batch_fn(
                    hashes,
                    *[_to_matrices(column[batch_slice]) for column in columns[n_texts:]]
                )
            )
        return pa.array(values, return_type)

    pair_cols = (
        []
        if pairs is None
        else [
            F.coalesce(pairs, F.array()).cast("array<struct<one: long, other: long>>")
        ]
    )
    return run(F.struct(*map(whole_text, texts), *pair_cols))


def _to_matrices(rows: pa.ListArray) -> list[np.ndarray]:
    pair_matrix = np.stack(
        [field.fill_null(0).to_numpy() for field in rows.flatten().flatten()]
    )
    return np.split(
        pair_matrix, np.cumsum(rows.value_lengths().to_numpy())[:-1], axis=1
    )
