"""k-means over an ``embedding`` column, with results that do not depend on row order or partitioning.

Centroids are initialized from a small hash-based sample, then refined with Lloyd iterations over the
full table until convergence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.vectors import squared_distances, to_matrix
from fleetfolio.operators.search.matrix_sums import sum_matrices

SAMPLES_PER_CLUSTER = 256
MAX_SAMPLE_SIZE = 32_768
SAMPLE_ITERATIONS = 25


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. Vectors are assigned to the nearest of ``anchors``; ``centres`` are the cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with ``cluster_id`` and the ``distance`` to that cluster's centroid."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["embedding"])
                labels = _assign_clusters(points, self.anchors)
                distances = np.linalg.norm(points - self.centres[labels], axis=1).round(
                    9
                )
                labelled = batch.drop_columns(["embedding"]).append_column(
                    "cluster_id", pa.array(labels, pa.int32())
                )
                yield labelled.append_column("distance", pa.array(distances))

        template_df = vectors.drop("embedding").withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )
        return vectors.mapInArrow(assign_batches, template_df.schema)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame to store alongside the index."""
        return spark.createDataFrame(
            list(enumerate(self.centres.tolist())),
            "cluster_id int, centre array<double>",
        )


def fit_clusters(vectors: DataFrame, k: int, tolerance: float = 0.015) -> Clusters:
    """Fit ``k`` non-empty clusters, or one per distinct vector if there are fewer than ``k``.

    Stops when the fraction of vectors that would be reassigned is at most ``tolerance``. Convergence is
    guaranteed because each iteration reduces the sum of squared distances. ``vectors`` is scanned once
    per iteration, so it should be stored or checkpointed.
    """
    vectors = vectors.select("embedding")
    sample = sample_distinct_vectors(
        vectors, max(k, min(k * SAMPLES_PER_CLUSTER, MAX_SAMPLE_SIZE)), vectors.count()
    )
    if len(sample) == 0:
        return Clusters(sample, sample)
    prev_centroids = fit_centroids(sample, k)
    sums, sizes, _ = _run_lloyd_iteration(vectors, prev_centroids, prev_centroids)
    while True:
        centroids = sums / sizes
        sums, sizes, reassigned_count = _run_lloyd_iteration(
            vectors, centroids, prev_centroids
        )
        if reassigned_count <= tolerance * sizes.sum():
            return Clusters(prev_centroids, centroids)
        prev_centroids = centroids
        if not sizes.all():
            prev_centroids = _reseed_empty_clusters(centroids, sample)[0]
            sums, sizes, _ = _run_lloyd_iteration(
                vectors, prev_centroids, prev_centroids
            )


def sample_distinct_vectors(
    vectors: DataFrame, sample_size: int, row_count: int
) -> np.ndarray:
    """Return the ``sample_size`` distinct vectors with the smallest hashes, or all of them if there are fewer."""
    distinct_df = vectors.select(
        F.xxhash64("embedding").alias("draw"), "embedding"
    ).dropDuplicates(["draw"])
    return to_matrix(
        collect_bottom_k_sample(distinct_df, sample_size, row_count)["embedding"]
    )


def collect_bottom_k_sample(
    df: DataFrame, sample_size: int, row_count: int
) -> pa.Table:
    """Collect the ``sample_size`` rows with the smallest ``draw`` (a 64-bit hash), in ascending order.

    Pre-filters to about twice the sample size, since a limit alone would collect ``sample_size`` rows
    from every task. The filter is relaxed if duplicates leave too few rows.
    """
    fraction = 2 * sample_size / max(row_count, 1)
    while True:
        filtered_df = (
            df
            if fraction >= 1
            else df.filter(F.col("draw") < int((fraction - 0.5) * 2**64))
        )
        sample = filtered_df.orderBy("draw").limit(sample_size).toArrow()
        if sample.num_rows == sample_size or fraction >= 1:
            return sample
        fraction *= 16


def fit_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Run k-means on a small matrix of distinct, randomly ordered vectors, initialized from its first ``k`` rows."""
    centroids, labels = _reseed_empty_clusters(sample[:k], sample)
    for _ in range(SAMPLE_ITERATIONS):
        membership = (labels == np.arange(len(centroids))[:, None]).astype(sample.dtype)
        prev_labels = labels
        centroids, labels = _reseed_empty_clusters(
            membership @ sample / np.maximum(membership.sum(axis=1, keepdims=True), 1),
            sample,
        )
        if np.array_equal(labels, prev_labels):
            break
    return centroids


def _reseed_empty_clusters(
    centroids: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reseed empty clusters with the points farthest from their nearest centroid. Return centroids and labels."""
    centroids = centroids.copy()
    for _ in range(len(centroids) + 1):
        distances = squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        empty_clusters = np.flatnonzero(
            np.bincount(labels, minlength=len(centroids)) == 0
        )
        if len(empty_clusters) == 0:
            break
        centroids[empty_clusters[0]] = points[distances.min(axis=1).argmax()]
    return centroids, labels


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each cluster's vector sum and size, and the number of vectors reassigned since ``prev_centroids``."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["embedding"])
        labels = _assign_clusters(points, centroids)
        membership = (labels == np.arange(len(centroids))[:, None]).astype(float)
        return np.column_stack(
            [
                membership @ points,
                membership.sum(axis=1),
                membership @ (labels != _assign_clusters(points, prev_centroids)),
            ]
        )

    totals = sum_matrices(
        vectors, compute_batch_stats, (len(centroids), centroids.shape[1] + 2)
    )
    return totals[:, :-2], totals[:, -2:-1], int(totals[:, -1].sum())


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)
