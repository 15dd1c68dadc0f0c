"""Match phrases in batches by intersecting the posting lists of one index segment."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from fleetfolio.llm.batches import TokenizedTexts, bounded_slices, sizes_to_offsets

# Each position is packed into the low 32 bits of an integer, with its key (e.g. a term code) in the high bits.
SHIFT = 32
POSITION_MASK = 2**SHIFT - 1
MAX_BATCH_CANDIDATES = 2**19


class PostingLists:
    """Positional postings for selected terms in a segment, stored as one sorted array of packed (term, position)."""

    def __init__(
        self,
        codes: np.ndarray,
        positions: pa.ListArray,
        n_terms: int,
        document_starts: np.ndarray,
    ):
        self.lengths = np.zeros(n_terms, np.int64)
        self.lengths[codes] = positions.value_lengths().to_numpy()
        self._starts = sizes_to_offsets(self.lengths)
        postings = (
            np.repeat(codes, self.lengths[codes]) << SHIFT
            | positions.flatten().to_numpy()
        )
        self._postings = np.append(postings, n_terms << SHIFT)
        self._document_starts = document_starts

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._document_starts, positions, "right") - 1

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and end of each occurrence, given a term code matrix with one phrase per row."""
        phrase_idx, start = self._intersect(phrases, slop)
        # The intersection only ensures that each term is near its expected position, so verify the term order.
        end = start + 1
        for offset in range(1, phrases.shape[1]):
            end += 1 + np.minimum(
                self._distance(phrases[phrase_idx, offset], end), slop + 1
            )
        is_match = (self._distance(phrases[phrase_idx, 0], start) == 0) & (
            end - start <= phrases.shape[1] + slop
        )
        is_match &= self.document_at(start) == self.document_at(end - 1)
        return phrase_idx[is_match], start[is_match], end[is_match]

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate starts from each phrase's rarest term, then filter by the other terms, rarest first."""
        offsets = np.argsort(self.lengths[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets[:, 0]]
        phrase_idx, posting_idx = _expand_ranges(
            self._starts[rarest_terms], self.lengths[rarest_terms]
        )
        max_start = (self._postings[posting_idx] & POSITION_MASK) - offsets[
            phrase_idx, 0
        ]
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (max_start[:, None] - np.arange(slop + 1)).ravel()
        is_candidate = start >= 0
        for rank in range(1, phrases.shape[1]):
            phrase_idx = phrase_idx[is_candidate]
            start = start[is_candidate]
            offset = offsets[phrase_idx, rank]
            is_candidate = (
                self._distance(phrases[phrase_idx, offset], start + offset) <= slop
            )
        return phrase_idx[is_candidate], start[is_candidate]

    def _distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, or a very large value if none."""
        search_keys = terms.astype(np.int64) << SHIFT | positions
        return (
            self._postings[np.searchsorted(self._postings, search_keys)] - search_keys
        )


class Phrases(NamedTuple):
    """Sliding word windows over items. Each window length has a term code matrix and the item index of each row."""

    n_terms: int
    by_length: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: TokenizedTexts, window_size: int) -> Self:
        n_words = np.diff(items.starts)
        lengths = np.minimum(n_words, window_size)
        by_length = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx = np.flatnonzero(lengths == length)
            range_idx, window_starts = _expand_ranges(
                items.starts[item_idx], n_words[item_idx] - length + 1
            )
            by_length.append(
                (
                    items.codes[window_starts[:, None] + np.arange(length)],
                    item_idx[range_idx],
                )
            )
        return cls(len(items.vocabulary), by_length)

    def matches(
        self, postings: PostingLists, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, exact-match flag, start and end of each merged span of overlapping occurrences."""
        spans = [np.empty((2, 0), np.int64)]
        for phrases, items in self.by_length:
            candidate_counts = postings.lengths[phrases].min(axis=1) * (slop + 1)
            candidate_rows = np.flatnonzero(candidate_counts)
            for batch in bounded_slices(
                candidate_counts[candidate_rows], MAX_BATCH_CANDIDATES
            ):
                batch_rows = candidate_rows[batch]
                phrase_idx, start, end = postings.occurrences(phrases[batch_rows], slop)
                span_key = 2 * items[batch_rows[phrase_idx]] + (
                    end - start == phrases.shape[1]
                )
                spans.append(_merge_spans(span_key << SHIFT | np.stack([start, end])))
        start, end = _merge_spans(np.hstack(spans))
        item_idx, is_exact = np.divmod(start >> SHIFT, 2)
        return (
            item_idx,
            is_exact.astype(bool),
            start & POSITION_MASK,
            end & POSITION_MASK,
        )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of (range index, value)."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - sizes_to_offsets(lengths)[:-1])[range_idx],
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as a (2, n) array of starts and ends."""
    starts, ends = np.sort(spans)
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.stack(
        [np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])]
    )
