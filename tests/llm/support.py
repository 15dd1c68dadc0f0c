"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import string
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetfolio.operators import relational
from fleetfolio.sources import scratch

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = "row key node bucket block part range lines kept staying means known time rule section _place _own_shuffle".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding each of ``COLLIDING_COLUMNS`` with its own name as the value."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def simulate_table_size(monkeypatch, large: bool) -> None:
    """If ``large``, disable small-table optimizations so that test data uses the large-table query plans."""
    if large:
        monkeypatch.setattr(scratch, "ONE_TASK_BYTES", 0)
        monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_removed] = random_words(rng, num_added)
    return words


def brute_force_connected_components[T: Hashable](
    nodes: Iterable[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: node for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] != components[right] and has_edge(left, right):
            min_label, max_label = sorted([components[left], components[right]])
            components = {
                node: min_label if label == max_label else label
                for node, label in components.items()
            }
    return components
