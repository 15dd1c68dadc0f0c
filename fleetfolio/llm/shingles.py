"""Task-level helpers for the Jaccard join: build shingle sets, generate their signatures and compare them.

A shingle is represented by a 64-bit hash, called a token, and a set by a sorted array of tokens.
Signatures follow the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (2016).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetfolio.llm.batches import sizes_to_offsets, split_words

# A token's level is ceil(log2(document frequency)). Tokens are indexed individually up to the first
# of these levels, in pairs up to the second, and in triples above that.
CLASS_LIMITS = (5, 10)
# Maximum number of tokens two sets can share in one group per class without sharing a combination: 0 + 1 + 2.
UNCOMBINED = sum(range(len(CLASS_LIMITS) + 1))


def shingle_sets(docs: pa.Table, shingle_words: int) -> dict[int, np.ndarray]:
    """Return the shingle set of each ``doc_id``, in ascending ID order. A text shorter than ``shingle_words`` is one shingle."""
    words = split_words(docs["text"].combine_chunks())
    lengths = np.diff(words.starts)
    word_hashes = pd.util.hash_array(
        words.vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )

    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    padding = np.arange(len(lengths)) * shingle_words
    padded = np.zeros(len(words.codes) + (len(lengths) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(words.codes)) + np.repeat(padding, lengths)] = word_hashes[
        words.codes
    ]
    tokens = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        tokens += padded[offset : offset + len(tokens)]
        tokens *= np.uint64(0x9E3779B97F4A7C15)
        tokens ^= tokens >> np.uint64(32)

    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    tokens_by_doc = defaultdict(list)
    for doc_id, start, count in zip(
        docs["doc_id"].to_pylist(), words.starts[:-1] + padding, shingle_counts
    ):
        tokens_by_doc[doc_id].append(tokens[start : start + count])
    return {
        doc_id: _unique_tokens(np.concatenate(tokens_by_doc[doc_id]))
        for doc_id in sorted(tokens_by_doc)
    }


def prefix_signatures(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict[int, int]:
    """Map each prefix signature of a set to the size of the largest candidate set it can match.

    Two sets at or above the threshold share a signature whose size bound on each side admits the other set.
    It is the first combination formed by their shared tokens in ascending frequency order. The prefix ends
    once a candidate with no shared combination would be missing too many tokens.
    """
    size, (numerator, denominator) = len(tokens), threshold.as_integer_ratio()
    max_missing = size * (denominator - numerator) // denominator
    n_unshared = size - int(np.count_nonzero(levels))
    if n_unshared > max_missing or not size:
        return {}
    order = np.argsort(levels, kind="stable")[n_unshared:]
    sorted_tokens = tokens[order].tolist()
    combination_sizes = (1 + np.searchsorted(CLASS_LIMITS, levels[order])).tolist()

    size_bounds = {}
    for n_groups in _group_counts(size - max_missing, size, threshold):
        groups, n_missing = defaultdict(list), n_unshared
        for token, k in zip(
            sorted_tokens,
            combination_sizes if n_groups else [1] * len(combination_sizes),
        ):
            if n_missing > max_missing:
                break
            group_tokens = groups[k, token % max(n_groups, 1)]
            max_candidate_size = (size - n_missing) * (
                numerator + denominator
            ) // numerator - size
            for other_tokens in combinations(group_tokens, k - 1):
                signature = (token + sum(other_tokens)) % 2**63
                size_bounds[signature] = max(
                    max_candidate_size, size_bounds.get(signature, 0)
                )
            n_missing += len(group_tokens) >= k - 1
            group_tokens.append(token)
    return size_bounds


def spanning_links(
    left: Mapping[int, np.ndarray], right: Mapping[int, np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of the similarity graph between ``left`` and ``right``. Sets must be non-empty."""
    ids = np.array([*left, *right])
    token_sets = [*left.values(), *right.values()]
    sizes = np.array([len(tokens) for tokens in token_sets])
    offsets = sizes_to_offsets(sizes)
    vocabulary, codes = np.unique(np.concatenate(token_sets), return_inverse=True)
    in_probe = np.zeros(len(vocabulary), bool)
    components = ids.copy()
    n_left = len(left)
    for probe in range(n_left, len(token_sets)):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        intersection = np.add.reduceat(
            in_probe[codes[: offsets[n_left]]], offsets[:n_left], dtype=np.int64
        )
        in_probe[probe_codes] = False
        union = sizes[probe] + sizes[:n_left] - intersection
        matches = np.flatnonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        matches = matches[components[matches] != components[probe]]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        yield from (
            (left_id, int(ids[probe])) for left_id in ids[matches[first_idx]].tolist()
        )
        components[np.isin(components, matched_components)] = components[probe]


def _group_counts(min_candidate_size: int, size: int, threshold: Fraction) -> set[int]:
    """Return the number of groups per token class for every possible size of the smaller set in a pair.

    Tokens are only combined within a group, and the group count doubles with the set size, so combinations
    grow linearly with text length. The count stays low enough for matching sets to share a combination.
    Zero means the sets are too small to combine tokens at all.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size_floors = [
        2**exponent
        for exponent in range(min_candidate_size.bit_length() - 1, size.bit_length())
    ]
    missing_limits = [
        floor * (denominator - numerator) // denominator for floor in size_floors
    ]
    return {
        min(max(max_missing, 1), (floor - max_missing - 1) // UNCOMBINED)
        for floor, max_missing in zip(size_floors, missing_limits)
    }


def _unique_tokens(tokens: np.ndarray) -> np.ndarray:
    tokens.sort()
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
