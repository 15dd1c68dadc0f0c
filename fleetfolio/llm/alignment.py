"""Seed-and-extend alignment of two text ranges: extend each match fully, then resume at the nearest hash match."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from fleetfolio.llm.prefix_hashes import PrefixHashes

LONG_RUN, SHORT_RUN = 32, 8
# Each span is packed into one integer, with its hash in the upper 32 bits and its start position in the lower 32.
SHIFT = 32


def aligned_length(hashes: PrefixHashes, left: range, right: range) -> int:
    """Count the code points in common runs that appear in the same order in both ranges.

    Long runs are aligned first so that a spurious match cannot skip past them. Short runs then fill the gaps.
    """
    runs = []
    left_start = left.start
    right_start = right.start
    for left_end, right_end, length in [
        *_common_runs(hashes, left, right, LONG_RUN),
        (left.stop, right.stop, 0),
    ]:
        gaps = range(left_start, left_end), range(right_start, right_end)
        # Spurious matches are shorter in narrower gaps, so scale the minimum run length with the gap size.
        min_length = min(max(max(map(len, gaps)).bit_length() - 1, 2), SHORT_RUN)
        runs += [
            *_common_runs(hashes, *gaps, min_length),
            (left_end, right_end, length),
        ]
        left_start = left_end + length
        right_start = right_end + length
    left_starts, right_starts, lengths = np.array(runs).T
    return int(lengths[hashes.equal(left_starts, right_starts, lengths)].sum())


def _common_runs(
    hashes: PrefixHashes, left: range, right: range, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily yield (left start, right start, length) for the nearest next common run of at least ``min_length``."""
    if min(len(left), len(right)) < min_length:
        return
    left_hashes, right_hashes = (
        hashes.sliding(text_range, min_length) << SHIFT for text_range in (left, right)
    )
    left_keys, right_keys = (
        np.sort(spans | np.arange(len(spans), dtype=np.uint64))
        for spans in (left_hashes, right_hashes)
    )
    candidate_keys = right_keys.take(
        np.searchsorted(right_keys, left_keys >> SHIFT << SHIFT), mode="clip"
    )
    anchors = np.sort(
        left_keys[(candidate_keys ^ left_keys) < 2**SHIFT] % 2**SHIFT
    ).tolist()
    left_hashes, right_hashes, right_keys = map(
        memoryview, (left_hashes, right_hashes, right_keys)
    )

    left_pos = right_pos = 0
    while True:
        match = None
        min_pos_sum = len(left_hashes) + len(right_hashes)
        for anchor_idx in range(bisect_left(anchors, left_pos), len(anchors)):
            anchor = anchors[anchor_idx]
            if anchor + right_pos >= min_pos_sum:
                break
            key_idx = bisect_left(right_keys, left_hashes[anchor] | right_pos)
            if (
                key_idx < len(right_keys)
                and anchor + (right_anchor := right_keys[key_idx] - left_hashes[anchor])
                < min_pos_sum
            ):
                match = (anchor, right_anchor)
                min_pos_sum = anchor + right_anchor
        if match is None:
            return
        left_pos, right_pos = match
        length = min_length - 1
        for left_hash, right_hash in zip(
            left_hashes[left_pos:], right_hashes[right_pos:]
        ):
            if left_hash != right_hash:
                break
            length += 1
        yield left.start + left_pos, right.start + right_pos, length
        left_pos = left_pos + length
        right_pos = right_pos + length
