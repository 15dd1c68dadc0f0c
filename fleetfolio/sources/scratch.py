"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.session import new_work_dir
from fleetfolio.sources.folders import Location

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Adaptive query execution coalesces up to this many bytes into one task after each shuffle. Tables at or
# below this size are read as a single partition up front to avoid those shuffles.
ONE_TASK_BYTES = 2**20


class ScratchSpace(Location):
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_work_dir(spark, label))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._path, True)

    def new_path(self) -> str:
        return f"{self.uri}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        return materialize_at(rows, self.new_path())


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a new table in shared storage. The table is not cleaned up automatically."""
    return materialize_at(rows, new_work_dir(rows.sparkSession, label))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that does not exist yet, and read them back.

    Shuffle file cleanup is enabled during the write because the upstream shuffles are never reused.
    Otherwise, their files would occupy executor disk space until a later garbage collection.
    """
    spark = rows.sparkSession
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, original_setting)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return (
        materialized_df.coalesce(1)
        if Location(spark, path).size_bytes() <= ONE_TASK_BYTES
        else materialized_df
    )
