"""Generate text embeddings with a pluggable model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.tokens import hashed_vectors
from fleetfolio.functions.vectors import from_matrix


@dataclass(frozen=True)
class Embedder:
    """A text embedding model.

    ``load`` runs once per task and returns a function that maps a list of texts to one vector of length
    ``dimension`` per text. ``name`` is stored with an index to prevent mixing embeddings from different models.
    """

    name: str
    dimension: int
    load: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]]
    batch_size: int = 1024

    def __call__(self, text: Column | str) -> Column:
        """Embed a text column. Null texts are not sent to the model and stay null."""

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load()
            for batch in batches:
                for start in range(0, len(batch), self.batch_size):
                    texts = batch.slice(start, self.batch_size)
                    vectors = np.zeros((len(texts), self.dimension))
                    if non_null_texts := texts.drop_null().to_pylist():
                        embeddings = np.reshape(
                            model(non_null_texts), (len(non_null_texts), self.dimension)
                        )
                        vectors[texts.is_valid().to_numpy(zero_copy_only=False)] = (
                            embeddings
                        )
                    yield from_matrix(vectors, texts.is_null())

        # Marked non-deterministic so that a filter on the vector does not run the model a second time.
        return F.arrow_udf(embed, "array<double>").asNondeterministic()(text)


def make_hashing_embedder(dimension: int) -> Embedder:
    """Create a feature-hashing embedder. It needs no training and captures lexical, not semantic, similarity."""
    return Embedder(
        f"hashed-tokens-{dimension}",
        dimension,
        lambda: partial(hashed_vectors, dimension=dimension),
    )


# Default embedder; works offline.
HASHING_EMBEDDER = make_hashing_embedder(256)


def with_embedding(
    df: DataFrame, text: str = "chunk_to_embed", embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    return df.withColumn("embedding", embedder(text))
