"""Wrap Python models as UDFs for use in column expressions."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TextModel = Callable[[Column], Column]


def python_text_model(
    load_model: Callable[[], Callable[[list[str]], Sequence[str]]], batch_size: int = 64
) -> TextModel:
    """Wrap a text-to-text model in an Arrow UDF for batch inference.

    ``load_model`` runs once per task and returns a function that maps a list of prompts to one response each.
    Null prompts are skipped and produce a null response.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            prompts = batch.to_pylist()
            responses = {}
            for indices in batched(
                (i for i, prompt in enumerate(prompts) if prompt is not None),
                batch_size,
            ):
                responses.update(
                    zip(indices, model([prompts[i] for i in indices]), strict=True)
                )
            yield pa.array([responses.get(i) for i in range(len(prompts))], pa.string())

    # Marked non-deterministic so that the optimizer never evaluates the model a second time.
    return F.arrow_udf(predict, "string").asNondeterministic()
