"""Run streaming queries with an available-now or processing-time trigger."""

from collections import Counter
from enum import Enum

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROGRESS_POLL_SECONDS = 2


class TriggerMode(Enum):
    """``TRIGGERED`` processes all available data and stops; ``CONTINUOUS`` keeps polling for new data."""

    TRIGGERED = "TRIGGERED"
    CONTINUOUS = "CONTINUOUS"

    @classmethod
    def _missing_(cls, value):
        return cls.__members__.get(str(value).upper())


def run_stream(
    writer: DataStreamWriter, mode: TriggerMode | str, interval: str
) -> StreamingQuery | None:
    """Run a stream in ``mode`` (case-insensitive). In continuous mode, return the query for the caller to stop."""
    if TriggerMode(mode) is TriggerMode.CONTINUOUS:
        return writer.trigger(processingTime=interval).start()
    run_available_now(writer)
    return None


def run_available_now(writer: DataStreamWriter) -> Counter:
    """Process all available data, stop, and return the observed metrics summed across micro-batches."""
    query = writer.trigger(availableNow=True).start()
    metrics_by_batch = {}
    try:
        finished = False
        while not finished:
            # recentProgress retains only the latest batches, so poll it while the query runs.
            finished = query.awaitTermination(PROGRESS_POLL_SECONDS)
            metrics_by_batch.update(
                {
                    progress.batchId: progress.observedMetrics
                    for progress in query.recentProgress
                }
            )
    finally:
        query.stop()
    totals = Counter()
    for batch_metrics in metrics_by_batch.values():
        for counts in batch_metrics.values():
            totals.update(counts.asDict())
    return totals
