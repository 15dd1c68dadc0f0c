"""Search parameters and top-k similarity search within a single partition."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetfolio.functions.vectors import to_matrix, normalize_rows

# Scores are compared and reported to nine decimals.
SCORE_SCALE = 10**9

# Number of scores held in memory at a time.
SCORES_PER_BLOCK = 2**20

# Maps a slice of the queries to a boolean mask of the candidates excluded for each query.
ExclusionMaskFn = Callable[[slice], np.ndarray]


class ColumnPair(NamedTuple):
    """A query column and the candidate column it is compared with."""

    query: str
    candidate: str


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for a top-k search, ranked by descending cosine similarity with ties broken by ascending key.

    ``carried`` lists extra candidate columns to include in the output. ``prefix`` requires the candidate value
    to start with the query value, unless the latter is null. ``other`` requires the two values to differ.
    """

    query_key: str
    candidate_key: tuple[str, ...]
    k: int
    carried: tuple[str, ...] = ()
    min_score: float = -1
    prefix: ColumnPair | None = None
    other: ColumnPair | None = None

    def __post_init__(self):
        if self.k < 1:
            raise ValueError("k must be at least 1")

    @property
    def reported(self) -> list[str]:
        return [*self.candidate_key, *self.carried]

    @property
    def query_columns(self) -> list[str]:
        return [
            self.query_key,
            *[pair.query for pair in (self.prefix, self.other) if pair],
        ]

    @property
    def candidate_columns(self) -> list[str]:
        return [
            *self.reported,
            *[pair.candidate for pair in (self.prefix, self.other) if pair],
        ]


def top_k_matches(
    queries: pa.Table, candidates: pa.Table, spec: SearchSpec
) -> pa.Table:
    """Return the query key, candidate output columns and ``score`` of each query's top-k matches."""
    match_blocks = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by(
            [(key, "descending") for key in spec.candidate_key]
        )
        match_blocks.extend(_top_scores(queries, candidates, spec))
    query_rows, candidate_rows, scores = np.concatenate(match_blocks, axis=1)
    matches = candidates.select(spec.reported).take(candidate_rows)
    columns = [
        queries[spec.query_key].take(query_rows),
        *matches.columns,
        pa.array(scores / SCORE_SCALE),
    ]
    return pa.table(columns, names=[spec.query_key, *spec.reported, "score"])


def top_k_over_batches(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], spec: SearchSpec
) -> Iterator[pa.RecordBatch]:
    """Run ``top_k_matches`` over a partition, keeping only one batch and the running top k in memory."""
    tie_breakers = [(key, "ascending") for key in spec.candidate_key]
    top_k = []
    for batch in batches:
        merged = pa.concat_tables(
            [*top_k, top_k_matches(queries, pa.table(batch), spec)]
        )
        merged = merged.sort_by(
            [(spec.query_key, "ascending"), ("score", "descending"), *tie_breakers]
        )
        # After sorting, a match is outside the top k if the row k positions earlier has the same query key.
        query_keys = merged[spec.query_key].to_numpy()
        outside_top_k = np.zeros(merged.num_rows, bool)
        outside_top_k[spec.k :] = query_keys[spec.k :] == query_keys[: -spec.k]
        top_k = [merged.filter(~outside_top_k)]
    for table in top_k:
        yield from table.to_batches()


def _top_scores(
    queries: pa.Table, candidates: pa.Table, spec: SearchSpec
) -> Iterator[np.ndarray]:
    """Yield the query indices, candidate indices and scaled scores of the top-k matches. Later candidates win ties."""
    num_candidates = candidates.num_rows
    query_matrix = normalize_rows(to_matrix(queries["embedding"])) * SCORE_SCALE
    candidate_matrix = normalize_rows(to_matrix(candidates["embedding"])).T
    rules = {_prefix_mismatch_mask: spec.prefix, _same_value_mask: spec.other}
    mask_fns = [
        rule(queries[pair.query], candidates[pair.candidate])
        for rule, pair in rules.items()
        if pair
    ]
    min_sort_key = round(spec.min_score * SCORE_SCALE) * num_candidates
    block_size = max(1, SCORES_PER_BLOCK // num_candidates)
    for start in range(0, queries.num_rows, block_size):
        block = slice(start, start + block_size)
        # Pack the score and candidate index into one integer so that a partial sort also breaks ties.
        sort_keys = np.rint(query_matrix[block] @ candidate_matrix).astype(
            np.int64
        ) * num_candidates + np.arange(num_candidates)
        for mask_fn in mask_fns:
            sort_keys[mask_fn(block)] = min_sort_key - 1
        top_keys = np.partition(sort_keys, -min(spec.k, num_candidates), axis=1)[
            :, -spec.k :
        ]
        rows, columns = np.nonzero(top_keys >= min_sort_key)
        scores, candidate_rows = np.divmod(top_keys[rows, columns], num_candidates)
        yield np.stack([start + rows, candidate_rows, scores])


def _prefix_mismatch_mask(
    prefixes: pa.ChunkedArray, texts: pa.ChunkedArray
) -> ExclusionMaskFn:
    encoded, texts = prefixes.fill_null(
        ""
    ).combine_chunks().dictionary_encode(), texts.fill_null("")
    mismatches = ~np.stack(
        [
            pc.starts_with(texts, prefix).to_numpy()
            for prefix in encoded.dictionary.to_pylist()
        ]
    )
    return lambda block: mismatches[encoded.indices.to_numpy()[block]]


def _same_value_mask(ours: pa.ChunkedArray, theirs: pa.ChunkedArray) -> ExclusionMaskFn:
    query_codes, candidate_codes = (
        pc.index_in(values, theirs.unique()).fill_null(-1).to_numpy()
        for values in (ours, theirs)
    )
    return lambda block: query_codes[block, None] == candidate_codes
