"""Read input tables stored as ``<name>.parquet`` in a single data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetfolio.sources.folders import Location
from fleetfolio.sources.schemas import DOCUMENT_TABLES, SCHEMAS

FILE_STREAM_OPTIONS = {
    # By default Spark skips files that are a week older than the newest one it has seen.
    "maxFileAge": "365000d",
    # Split a backlog into multiple micro-batches so that a failure only reprocesses the last one.
    "maxBytesPerTrigger": str(2**40),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with ``scan_table``, repartitioning small document tables to use all cores."""
    df = scan_table(spark, data_dir, name)
    return repartition_if_needed(df, df) if name in DOCUMENT_TABLES else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with the same repartitioning as ``read_table``."""
    df = stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
    return (
        repartition_if_needed(df, scan_table(spark, data_dir, name))
        if name in DOCUMENT_TABLES
        else df
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single file. If omitted, the schema is inferred from existing files.

    Files are tracked by path, so the landing directory must be append-only.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).options(
        **FILE_STREAM_OPTIONS
    )
    if Location(spark, path).is_file():
        # File streams require a directory or a glob, so build a glob that matches only this file.
        parent_dir, separator, name = path.rpartition("/")
        escaped_name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)
        path = f"{parent_dir}{separator}{{{escaped_name}}}"
    return reader.parquet(path)


def repartition_if_needed(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its underlying file scan, ``scan_df``, would leave at least half the cores idle.

    Large inputs already have enough splits and are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else df
    )
