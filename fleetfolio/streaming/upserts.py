"""Upsert streams into keyed tables and vector indexes, applying each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetfolio.operators.search.vector_index import VectorIndex
from fleetfolio.sources.keyed_table import KeyedTable
from fleetfolio.streaming.triggers import TriggerMode, run_stream

POLL_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class LiveTable:
    """A keyed table updated from a stream, with an optional ``present`` transform applied on read."""

    table: KeyedTable
    stream: DataFrame
    write: Callable[[DataFrame, int], None]
    present: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        return self.present(self.table.read()) if self.present else self.table.read()

    def refresh(self) -> DataFrame:
        """Process all available data, stop, and return the updated table."""
        write_stream_to_table(self.table, self.stream, self.write)
        return self.read()

    def follow(self, interval: str = POLL_INTERVAL) -> StreamingQuery:
        """Keep processing new data until the returned query is stopped."""
        return write_stream_to_table(
            self.table, self.stream, self.write, TriggerMode.CONTINUOUS, interval
        )


def write_stream_to_table(
    table: KeyedTable,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: TriggerMode | str = TriggerMode.TRIGGERED,
    interval: str = POLL_INTERVAL,
) -> StreamingQuery | None:
    """Call ``write_batch`` with each micro-batch and its batch ID, which it must pass on to the table.

    The table commits the batch ID together with the rows, so batches replayed after a failure are
    skipped. The streaming checkpoint is stored with the table and resets when the table is recreated.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.describe()["batch"]:
            write_batch(batch_df, batch_id)

    checkpoint_path = f"{table.path}/_progress/{table.describe()['id']}"
    writer = stream_df.writeStream.foreachBatch(write_if_uncommitted).option(
        "checkpointLocation", checkpoint_path
    )
    return run_stream(writer, mode, interval)


def upsert_stream_to_index(
    index: VectorIndex,
    chunks_df: DataFrame,
    precedence: Sequence[str],
    mode: TriggerMode | str = TriggerMode.TRIGGERED,
    interval: str = POLL_INTERVAL,
    expect_new: bool = False,
) -> StreamingQuery | None:
    """Upsert a stream of chunks into an index. A late row never overwrites one with higher ``precedence``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        index.upsert(batch_df, precedence, batch_id, expect_new)

    return write_stream_to_table(index.table, chunks_df, upsert_batch, mode, interval)
