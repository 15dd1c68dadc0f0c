"""Ingest landed data into raw tables, unchanged and exactly once, with lineage metadata."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.session import run_concurrently
from fleetfolio.sources.files import (
    SOURCE_FILE_COLUMN,
    LIBRARY_TO_SOURCE_COLUMNS,
    FileSource,
)
from fleetfolio.sources.schemas import FEED_SCHEMAS
from fleetfolio.sources.tables import stream_parquet
from fleetfolio.sources.warehouse import AppendResult, Warehouse

INGESTED_AT_COLUMN = "_ingested_at"
INGEST_DATE_COLUMN = "_ingest_date"
PARSED_AT_COLUMN = "_parsed_at"
PROCESSED_AT_COLUMN = "_processed_at"


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file path. ``df`` must come directly from a file source."""
    return df.withColumns(
        {
            INGESTED_AT_COLUMN: F.current_timestamp(),
            SOURCE_FILE_COLUMN: F.col("_metadata.file_path"),
        }
    )


def with_audit_timestamps(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the current timestamp and the ingest date partition column."""
    return df.withColumns(
        {timestamp_col: F.current_timestamp(), INGEST_DATE_COLUMN: F.current_date()}
    )


def ingest_files(
    warehouse: Warehouse,
    source: FileSource,
    suffix: str = ".pdf",
    name: str = "raw_reports",
) -> AppendResult:
    """Append the bytes, size and modification time of new files ending in ``suffix``. Content is not validated."""
    files_df = source.stream(
        warehouse.spark, f"*{suffix}", warehouse.path(f"{name}_passed_over")
    )
    return warehouse.append(
        name, files_df.withColumn(INGESTED_AT_COLUMN, F.current_timestamp())
    )


def ingest_library(
    warehouse: Warehouse, source: FileSource, pattern: str = "*.pdf"
) -> AppendResult:
    """Append new library files using the ``binaryFile`` source's column names, partitioned by ingest date."""
    files_df = source.stream(
        warehouse.spark, pattern, warehouse.path("raw_library_passed_over")
    )
    files_df = files_df.drop(SOURCE_FILE_COLUMN).withColumnsRenamed(
        LIBRARY_TO_SOURCE_COLUMNS
    )
    return warehouse.append(
        "raw_library",
        with_audit_timestamps(files_df, INGESTED_AT_COLUMN),
        [INGEST_DATE_COLUMN],
    )


def ingest_feed(
    warehouse: Warehouse, name: str, path: str, schema: str | None = None
) -> AppendResult:
    """Append rows from a feed's new Parquet files. The schema is inferred if none is provided or declared."""
    return warehouse.append(
        name,
        with_lineage(
            stream_parquet(warehouse.spark, path, schema or FEED_SCHEMAS.get(name))
        ),
    )


def ingest_feeds(
    warehouse: Warehouse, paths: Mapping[str, str]
) -> dict[str, AppendResult]:
    """Ingest several feeds concurrently, each into a raw table of the same name."""
    return run_concurrently(
        warehouse.spark,
        {
            name: partial(ingest_feed, warehouse, name, path)
            for name, path in paths.items()
        },
    )
