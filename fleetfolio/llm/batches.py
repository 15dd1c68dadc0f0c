"""Helpers for processing Arrow batches of text in Python tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes[starts[i]:starts[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace and the ASCII ``separators``. Nulls produce no words."""
    # Concatenation copies a sliced array into its own buffers.
    lowercased = pc.ascii_lower(pa.concat_arrays([texts]).fill_null(""))
    _, offsets, data = lowercased.buffers()
    normalized = pa.py_buffer(
        data.to_pybytes().translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [None, offsets, normalized]
        )
    )
    is_word = byte_lengths(tokens.values) > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )
