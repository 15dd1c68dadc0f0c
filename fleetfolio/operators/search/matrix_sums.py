"""Distributed summation of fixed-size matrices, shared by the iterative training algorithms."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.vectors import from_matrix, to_matrix


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``batch_fn`` to each record batch and sum the resulting matrices.

    Each task computes a partial sum, and a shuffle aggregates these by matrix row, so the driver
    collects only one matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"line": nonzero_rows, "values": from_matrix(total[nonzero_rows])}
        )

    partial_sums = df.mapInArrow(sum_partition, "line long, values array<double>")
    row_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("values"))))
    totals = partial_sums.groupBy("line").agg(row_sum.alias("values")).toArrow()
    matrix = np.zeros(shape)
    if totals.num_rows:
        matrix[totals["line"].to_numpy()] = to_matrix(totals["values"])
    return matrix
