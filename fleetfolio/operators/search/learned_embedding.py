"""Train an embedding model on a corpus using latent semantic analysis.

The top singular vectors of the corpus's TF-IDF matrix are computed by randomized subspace iteration (Halko,
Martinsson and Tropp, 2011), with one scan of the texts per pass. Terms are hashed into a fixed number of
buckets and the model stores one vector per bucket, so every term is covered and the model size is bounded.
"""

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.tokens import token_occurrences
from fleetfolio.functions.vectors import from_matrix, to_matrix, normalize_rows
from fleetfolio.operators.search.embedding import Embedder
from fleetfolio.operators.search.matrix_sums import sum_matrices

OVERSAMPLING_DIMENSIONS = 16
TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class TermModel:
    """Embeds a text as the L2-normalized sum of the bucket vectors of its distinct terms.

    ``buckets`` holds the sorted IDs of the hash buckets, out of ``n_buckets``, that occur in the training corpus.
    """

    n_buckets: int
    buckets: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame, dimension: int) -> "TermModel":
        table = df.toArrow().sort_by("bucket")
        vectors = to_matrix(table["vector"]).reshape(-1, dimension)
        return cls(
            max(table["n_buckets"].to_pylist(), default=1),
            table["bucket"].to_numpy(),
            vectors,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        df = spark.createDataFrame(
            pa.table({"bucket": self.buckets, "vector": from_matrix(self.vectors)})
        )
        return df.withColumn("n_buckets", F.lit(self.n_buckets))

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        text_indices, term_buckets = _hash_terms(texts, self.n_buckets)
        is_known = np.isin(term_buckets, self.buckets)
        sums = np.zeros((len(texts), self.vectors.shape[1]))
        if is_known.any():
            nonempty_indices, offsets = np.unique(
                text_indices[is_known], return_index=True
            )
            sums[nonempty_indices] = np.add.reduceat(
                self.vectors[np.searchsorted(self.buckets, term_buckets[is_known])],
                offsets,
            )
        return normalize_rows(sums).round(9)

    def embedder(self) -> Embedder:
        """Wrap the model in an ``Embedder`` whose name includes a hash of its weights."""
        name = (
            f"learned-terms-{hashlib.sha256(self.vectors.tobytes()).hexdigest()[:12]}"
        )
        return Embedder(
            name, self.vectors.shape[1], lambda: self.embed, TEXT_BATCH_SIZE
        )


def fit_term_model(
    df: DataFrame,
    text_column: str = "chunk_to_embed",
    dimension: int = 64,
    n_buckets: int = 2**17,
    passes: int = 2,
) -> TermModel:
    """Fit a ``TermModel`` on the full corpus. ``df`` should be stored or checkpointed."""
    texts = df.select(F.col(text_column).alias("text")).dropna()
    buckets, idf = _compute_bucket_idf(texts, n_buckets)
    vectors = np.zeros((len(buckets), dimension))
    if len(buckets):
        basis = np.random.default_rng(0).standard_normal(
            (len(buckets), dimension + OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(passes):
            basis = np.linalg.svd(
                _multiply_by_covariance(
                    texts, TermModel(n_buckets, buckets, basis), idf
                ),
                False,
            ).U
        vectors[:, : min(dimension, len(buckets))] = idf[:, None] * basis[:, :dimension]
    return TermModel(n_buckets, buckets, vectors)


def _compute_bucket_idf(
    texts: DataFrame, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty buckets and their inverse document frequencies."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, term_buckets = _hash_terms(
                batch["text"].to_pylist(), n_buckets
            )
            buckets, counts = np.unique(
                np.unique(text_indices * n_buckets + term_buckets) % n_buckets,
                return_counts=True,
            )
            # Sentinel bucket -1 sorts first and holds the total document count.
            yield pa.record_batch(
                {
                    "bucket": np.append(-1, buckets),
                    "texts": np.append(batch.num_rows, counts),
                }
            )

    counts_df = (
        texts.mapInArrow(count_documents, "bucket long, texts long")
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"))
    )
    buckets, doc_freqs = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("bucket").columns
    )
    return buckets[1:], np.log((1 + doc_freqs[:1]) / doc_freqs[1:])


def _multiply_by_covariance(
    texts: DataFrame, model: TermModel, idf: np.ndarray
) -> np.ndarray:
    """Multiply the model's vectors by the corpus's term covariance matrix without materializing that matrix."""

    def compute_batch_product(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros_like(model.vectors)
        for text_batch in batched(batch["text"].to_pylist(), TEXT_BATCH_SIZE):
            text_indices, term_buckets = _hash_terms(text_batch, model.n_buckets)
            bucket_indices = np.searchsorted(model.buckets, term_buckets)
            active_indices, column_indices = np.unique(
                bucket_indices, return_inverse=True
            )
            weights = np.zeros((len(text_batch), len(active_indices)))
            weights[text_indices, column_indices] = idf[bucket_indices]
            weights = normalize_rows(weights)
            total[active_indices] += weights.T @ (
                weights @ model.vectors[active_indices]
            )
        return total

    return sum_matrices(texts, compute_batch_product, model.vectors.shape)


def _hash_terms(texts: Sequence[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each term occurrence."""
    text_indices, token_indices, tokens = token_occurrences(texts)
    return (
        text_indices,
        np.array(
            [zlib.crc32(token.encode()) % n_buckets for token in tokens], dtype=int
        )[token_indices],
    )
