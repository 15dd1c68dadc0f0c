"""Approximate nearest neighbour search: partition vectors into cells and probe only the cells nearest each query.

Cells come from residual quantization (Chen, Guan and Wang, 2010). A few codebooks of at most 256
centroids each can address millions of cells, so the model shipped to tasks stays small regardless of
index size. Centroids are fitted on all vectors. The number of probes is tuned against an exact search
on a sample of queries and stored with the index. The same algorithm is used at every scale, and scores
are always exact cosine similarities.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.functions.top_matches import SearchSpec
from fleetfolio.functions.vectors import (
    from_matrix,
    squared_distances,
    to_matrix,
    normalize_rows,
)
from fleetfolio.operators.relational import lookup_join, union_all
from fleetfolio.operators.search.clustering import (
    fit_centroids,
    collect_bottom_k_sample,
    sample_distinct_vectors,
)
from fleetfolio.operators.search.matrix_sums import sum_matrices
from fleetfolio.operators.search.similarity import (
    find_nearest_neighbours,
    find_nearest_neighbours_by_group,
    select_valid_embeddings,
)
from fleetfolio.session import checkpoint_dataframe
from fleetfolio.sources.folders import Location
from fleetfolio.sources.warehouse import Warehouse

# Cell size grows with the square root of the group size, up to about this many vectors.
CELL_ROWS = 1024
FITTING_PASSES = 2
CODEBOOK_SIZE = 256
SAMPLES_PER_CENTROID = 64
TUNING_QUERY_COUNT = 512
# Tuning retrieves this multiple of k neighbours, to determine which would replace a missed one.
TUNING_DEPTH = 16
MIN_PROBES = 2
MAX_LISTED_CELLS = 1000
NO_CELL = -1


@dataclass(frozen=True)
class Quantizer:
    """Residual quantizer: each codebook encodes the previous ones' residual. A cell is one centroid per codebook."""

    codebooks: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(cls, vectors: DataFrame, row_count: int, cell_count: int) -> "Quantizer":
        """Initialize centroids from a hash-based sample, then refine them with Lloyd iterations over all vectors."""
        levels = max(1, math.ceil(math.log(cell_count, CODEBOOK_SIZE)))
        codebook_size = math.ceil(cell_count ** (1 / levels))
        residuals = normalize_rows(
            sample_distinct_vectors(
                vectors, codebook_size * SAMPLES_PER_CENTROID, row_count
            )
        ).astype(np.float32)
        codebooks = []
        for _ in range(levels):
            codebooks.append(fit_centroids(residuals, codebook_size))
            residuals = (
                residuals
                - codebooks[-1][
                    squared_distances(residuals, codebooks[-1]).argmin(axis=1)
                ]
            )
        quantizer = cls(tuple(codebooks))
        for _ in range(FITTING_PASSES):
            quantizer = quantizer._refined(vectors.select("embedding"))
        return quantizer

    def nearest_cells(
        self, vectors: np.ndarray, cell_counts: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return each vector's ``probes`` nearest cells out of about ``cell_counts``, padded with ``NO_CELL``."""
        cell_ids = np.full((len(vectors), probes), NO_CELL)
        block_size = max(1, 8192 // probes)
        for cell_count in np.unique(cell_counts):
            row_indices = np.flatnonzero(cell_counts == cell_count)
            for block in np.split(
                row_indices, range(block_size, len(row_indices), block_size)
            ):
                block_cells = self._beam_search(
                    normalize_rows(vectors[block]), cell_count, probes
                )
                cell_ids[block, : block_cells.shape[1]] = block_cells
        return cell_ids

    def probed_cells(self, probes: int) -> Column:
        """Return ``nearest_cells`` as an array column. Rows need an ``embedding`` and their group's ``cell_count``."""

        def assign_cells(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for vectors, cell_counts in batches:
                yield from_matrix(
                    self.nearest_cells(
                        to_matrix(vectors), cell_counts.to_numpy(), probes
                    )
                )

        cells = F.arrow_udf(assign_cells, "array<long>").asNondeterministic()(
            "embedding", "cell_count"
        )
        return F.array_remove(cells, NO_CELL)

    def _refined(self, vectors: DataFrame) -> "Quantizer":
        """Return a quantizer with each centroid updated to the mean of its assigned residuals, in a single scan."""
        centroids = np.concatenate(self.codebooks)

        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            residuals = normalize_rows(to_matrix(batch["embedding"]))
            stats = []
            for codebook in self.codebooks:
                labels = squared_distances(residuals, codebook).argmin(axis=1)
                membership = (labels == np.arange(len(codebook))[:, None]).astype(float)
                stats.append(
                    np.column_stack([membership @ residuals, membership.sum(axis=1)])
                )
                residuals = residuals - codebook[labels]
            return np.concatenate(stats)

        sums, sizes = np.hsplit(
            sum_matrices(
                vectors, compute_batch_stats, (len(centroids), centroids.shape[1] + 1)
            ),
            [-1],
        )
        # Round to mask floating-point differences caused by summation order.
        new_centroids = (
            np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
            .round(5)
            .astype(np.float32)
        )
        return Quantizer(tuple(np.split(new_centroids, len(self.codebooks))))

    def _beam_search(
        self, vectors: np.ndarray, cell_count: int, probes: int
    ) -> np.ndarray:
        """Find the nearest cells by beam search. Smaller groups use fewer codebooks and only part of the last one."""
        residuals = vectors[:, None, :]
        cells = np.zeros((len(vectors), 1), np.int64)
        row_indices = np.arange(len(vectors))[:, None]
        for codebook in self.codebooks:
            centroids = codebook[:cell_count]
            distances = squared_distances(
                residuals.reshape(-1, vectors.shape[1]), centroids
            ).reshape(len(vectors), -1)
            beam = np.argpartition(
                distances, min(probes, distances.shape[1]) - 1, axis=1
            )[:, :probes]
            parent_indices, centroid_indices = np.divmod(beam, len(centroids))
            cells = (
                cells[row_indices, parent_indices] * len(centroids) + centroid_indices
            )
            cell_count = math.ceil(cell_count / len(centroids))
            if cell_count == 1:
                break
            residuals = (
                residuals[row_indices, parent_indices] - centroids[centroid_indices]
            )
        return cells


@dataclass(frozen=True)
class CellIndex:
    """An inverted file (IVF) index of candidates by ``cell``. With ``within``, each group has its own cells."""

    candidates: DataFrame
    quantizer: Quantizer
    cell_count: int
    within: tuple[str, ...] = ()
    group_cells: DataFrame | None = None
    probes: int = MIN_PROBES

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        within: tuple[str, ...] = (),
        cell_rows: int = CELL_ROWS,
    ) -> "CellIndex":
        """Assign candidates to cells. They need finite, nonzero embeddings and should be stored or checkpointed."""
        group_size = F.count("*")
        cells_per_group = F.ceil(
            F.greatest(F.sqrt(group_size) / 3, group_size / cell_rows)
        )
        groups = candidates.groupBy(*within).agg(
            group_size.alias("rows"), cells_per_group.alias("cell_count")
        )
        row_count, cell_count = groups.agg(F.sum("rows"), F.max("cell_count")).first()
        single_cell_df = candidates.withColumn("cell", F.lit(0).cast("long"))
        index = cls(
            single_cell_df,
            Quantizer(),
            cell_count or 1,
            within,
            groups.drop("rows") if within else None,
        )
        if not row_count:
            return index
        quantizer = Quantizer.fit(candidates, row_count, cell_count)
        assigned_df = index._with_cell_count(candidates).withColumn(
            "cell", quantizer.probed_cells(1)[0]
        )
        return replace(
            index,
            candidates=checkpoint_dataframe(assigned_df.drop("cell_count")),
            quantizer=quantizer,
        )

    @staticmethod
    def exists(warehouse: Warehouse, name: str) -> bool:
        return _get_quantizer_location(warehouse, name).exists()

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "CellIndex":
        model = json.loads(_get_quantizer_location(warehouse, name).read_text())
        quantizer = Quantizer(tuple(map(np.float32, model["codebooks"])))
        groups = warehouse.read(f"{name}_groups") if model["within"] else None
        return cls(
            warehouse.read(name),
            quantizer,
            model["cell_count"],
            tuple(model["within"]),
            groups,
            model["probes"],
        )

    def store(self, warehouse: Warehouse, name: str) -> None:
        """Write the index to the warehouse, clustered by cell so that small query batches read only a few files."""
        warehouse.replace_clustered(
            name, self.candidates, ["cell", F.xxhash64("embedding")]
        )
        if self.within:
            warehouse.replace(f"{name}_groups", self.group_cells)
        codebooks = [codebook.tolist() for codebook in self.quantizer.codebooks]
        model = {
            "codebooks": codebooks,
            "cell_count": self.cell_count,
            "within": self.within,
            "probes": self.probes,
        }
        _get_quantizer_location(warehouse, name).publish_text(json.dumps(model))

    def exact_search(self, queries: DataFrame, spec: SearchSpec) -> DataFrame:
        if self.within:
            return find_nearest_neighbours_by_group(
                queries, self.candidates, spec, self.within
            )
        return find_nearest_neighbours(queries, self.candidates, spec)

    def probes_for(
        self, queries: DataFrame, spec: SearchSpec, recall: float, score_loss: float = 2
    ) -> int:
        """Estimate the required number of probes from a sample of ``queries``.

        The sample must reach the target ``recall`` with a mean score loss of at most ``score_loss``.
        """
        valid_queries = self._with_cell_count(
            select_valid_embeddings(queries, *spec.query_columns, *self.within)
        )
        sample = collect_bottom_k_sample(
            valid_queries.withColumn("draw", F.xxhash64(spec.query_key)),
            TUNING_QUERY_COUNT,
            queries.count(),
        )
        tuning_spec = replace(
            spec, k=spec.k * (TUNING_DEPTH if score_loss < 2 else 1), carried=("cell",)
        )
        exact_matches = self.exact_search(
            queries.sparkSession.createDataFrame(sample), tuning_spec
        )
        ground_truth = defaultdict(list)
        for key, _, cell, score in sorted(
            exact_matches.select(spec.query_key, "rank", "cell", "score").collect()
        ):
            ground_truth[key].append((cell, score))
        vectors = to_matrix(sample["embedding"])
        cell_counts = sample["cell_count"].to_numpy()

        def meets_targets(probes: int) -> bool:
            hits = []
            losses = []
            query_cells = self.quantizer.nearest_cells(vectors, cell_counts, probes)
            for key, cells in zip(sample[spec.query_key].to_pylist(), query_cells):
                probed, true_top_k = set(cells.tolist()), ground_truth[key][: spec.k]
                approx_scores = [
                    score for cell, score in ground_truth[key] if cell in probed
                ] + [-1] * spec.k
                hits += [cell in probed for cell, _ in true_top_k]
                losses += [
                    score - approx_score
                    for (_, score), approx_score in zip(true_top_k, approx_scores)
                ]
            return sum(hits) >= recall * len(hits) and sum(losses) <= score_loss * len(
                losses
            )

        probes = MIN_PROBES
        while not meets_targets(probes):
            probes = math.ceil(probes * 1.2)
        return probes

    def search(
        self, queries: DataFrame, spec: SearchSpec, probes: int | None = None
    ) -> DataFrame:
        """Return the top-k candidates in each query's nearest cells, retrying with more probes if too few match."""
        probes, results = probes or self.probes, []
        pending_queries = self._with_cell_count(
            select_valid_embeddings(queries, *spec.query_columns, *self.within)
        )
        while True:
            routed_queries = checkpoint_dataframe(
                pending_queries.withColumn("cells", self.quantizer.probed_cells(probes))
            )
            query_cells = routed_queries.withColumn("cell", F.explode("cells"))
            matches = find_nearest_neighbours_by_group(
                query_cells,
                self._candidates_in(query_cells, probes),
                spec,
                [*self.within, "cell"],
            )
            matches = checkpoint_dataframe(matches)
            completed_keys = matches.filter(F.col("rank") == spec.k).select(
                spec.query_key
            )
            # A query with fewer cells than probes has already searched every cell, so it is not retried.
            pending_queries = routed_queries.filter(F.size("cells") == probes).join(
                completed_keys, spec.query_key, "left_anti"
            )
            if pending_queries.isEmpty():
                return union_all([*results, matches])
            results.append(
                matches.join(
                    pending_queries.select(spec.query_key), spec.query_key, "left_anti"
                )
            )
            probes *= 4

    def _candidates_in(self, query_cells: DataFrame, probes: int) -> DataFrame:
        """Filter candidates by cell to enable file skipping when only a small fraction of cells is probed."""
        if 4 * probes > self.cell_count:
            return self.candidates
        cells = [
            row.cell
            for row in query_cells.select("cell").distinct().take(MAX_LISTED_CELLS + 1)
        ]
        return (
            self.candidates.filter(F.col("cell").isin(cells))
            if len(cells) <= MAX_LISTED_CELLS
            else self.candidates
        )

    def _with_cell_count(self, rows: DataFrame) -> DataFrame:
        if self.within:
            return lookup_join(rows, self.group_cells, self.within, "inner")
        return rows.withColumn("cell_count", F.lit(self.cell_count))


def build_tuned_index(
    queries: DataFrame,
    candidates: DataFrame,
    spec: SearchSpec,
    recall: float = 0.92,
    within: tuple[str, ...] = (),
    cell_rows: int = CELL_ROWS,
    score_loss: float = 2,
) -> CellIndex:
    """Build a cell index and tune its probe count on ``queries``. See ``CellIndex.probes_for`` for the targets."""
    if recall > 1 or score_loss < 0:
        raise ValueError("recall must be at most 1 and score_loss at least 0")
    valid_candidates = select_valid_embeddings(
        candidates, *spec.candidate_columns, *within
    )
    index = CellIndex.build(
        checkpoint_dataframe(prune_duplicate_vectors(valid_candidates, spec, within)),
        within,
        cell_rows,
    )
    return replace(index, probes=index.probes_for(queries, spec, recall, score_loss))


def find_approximate_neighbours(
    queries: DataFrame, candidates: DataFrame, spec: SearchSpec, *args, **kwargs
) -> DataFrame:
    """Build an index and search it once. Extra arguments are passed to ``build_tuned_index``."""
    return build_tuned_index(queries, candidates, spec, *args, **kwargs).search(
        queries, spec
    )


def prune_duplicate_vectors(
    candidates: DataFrame, spec: SearchSpec, within: tuple[str, ...] = ()
) -> DataFrame:
    """Drop excess duplicates of each vector to avoid skewed cells.

    A query returns at most ``k`` duplicates and excludes at most one owner, so keeping ``k`` duplicates from each
    of ``k + 1`` owners leaves its scores unchanged. Spark also applies the owner limit before the shuffle.
    """
    filter_columns = [spec.prefix.candidate] if spec.prefix else []
    owner_columns = [spec.other.candidate] if spec.other else spec.candidate_key
    vector_window = Window.partitionBy(*within, *filter_columns, "_digest").orderBy(
        *owner_columns
    )
    owner_window = Window.partitionBy(
        *within, *filter_columns, "_digest", *owner_columns
    ).orderBy(*spec.candidate_key)
    return (
        candidates.withColumn(
            "_digest", F.struct(F.xxhash64("embedding"), F.hash("embedding"))
        )
        .withColumn("_owner", F.dense_rank().over(vector_window))
        .filter(F.col("_owner") <= spec.k + 1)
        .withColumn("_copy", F.row_number().over(owner_window))
        .filter(F.col("_copy") <= spec.k)
        .select(*candidates.columns)
    )


def _get_quantizer_location(warehouse: Warehouse, name: str) -> Location:
    return Location(warehouse.spark, f"{warehouse.path(name)}/_quantizer.json")
