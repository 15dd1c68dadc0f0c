"""Batch tokenization inside a task. Python processes each distinct word once; the rest is vectorized in Arrow."""

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetfolio.functions.vectors import normalize_rows

# Tokens are maximal runs of Unicode letters and numbers.
TOKEN = re.compile(r"[^\W_]+")

# Translation table that maps non-alphanumeric ASCII bytes to spaces.
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class Occurrences(NamedTuple):
    """Sparse document-term matrix in COO format: text ``rows[i]`` contains the token ``tokens[columns[i]]``."""

    rows: np.ndarray
    columns: np.ndarray
    tokens: list[str]


def token_occurrences(texts: Sequence[str]) -> Occurrences:
    """Return the distinct lowercase tokens of each text, ordered by text and then by token."""
    normalized = pa.array(
        [text.encode().translate(_SEPARATORS_TO_SPACES) for text in texts],
        pa.large_string(),
    )
    words = pc.ascii_split_whitespace(normalized)
    encoded = words.flatten().dictionary_encode()
    # A word is usually one token, but non-ASCII separators may split it further.
    word_tokens = [
        [token.lower() for token in TOKEN.findall(word)]
        for word in encoded.dictionary.to_pylist()
    ]
    vocabulary = sorted({token for tokens in word_tokens for token in tokens})
    token_to_id = {token: index for index, token in enumerate(vocabulary)}
    token_ids = pa.array(
        [[token_to_id[token] for token in tokens] for tokens in word_tokens],
        pa.list_(pa.int64()),
    ).take(encoded.indices)
    rows = (
        pc.list_parent_indices(words).take(pc.list_parent_indices(token_ids)).to_numpy()
    )
    flat_indices = np.sort(rows * len(vocabulary) + token_ids.flatten().to_numpy())
    return Occurrences(
        *np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(vocabulary)
        ),
        vocabulary
    )


def hashed_vectors(texts: Sequence[str], dimension: int) -> np.ndarray:
    """Apply signed feature hashing (Weinberger et al., 2009) to each text's distinct tokens, then L2-normalize.

    The first byte of a token's MD5 digest selects its bucket, and the parity of the second sets its sign.
    The third byte extends the bucket index beyond 256 dimensions.
    """
    rows, columns, tokens = token_occurrences(texts)
    digests = b"".join(
        hashlib.md5(token.encode(), usedforsecurity=False).digest()[:3]
        for token in tokens
    )
    low_byte, sign_byte, high_byte = (
        np.frombuffer(digests, np.uint8).astype(int).reshape(-1, 3).T
    )
    buckets = (low_byte + 256 * high_byte) % dimension
    signs = np.where(sign_byte % 2, -1.0, 1.0)
    counts = np.bincount(
        rows * dimension + buckets[columns], signs[columns], len(texts) * dimension
    )
    return normalize_rows(counts.reshape(-1, dimension))
