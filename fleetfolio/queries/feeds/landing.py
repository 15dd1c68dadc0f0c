"""Ingest, validate and export landed data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.operators.quality import validate_feeds, count_record_versions
from fleetfolio.operators.relational import union_all
from fleetfolio.plans.snapshots import export_feeds, count_table_rows
from fleetfolio.queries.inputs import get_feed_paths, feeds, get_packed_files
from fleetfolio.sources.files import SOURCE_TO_LIBRARY_COLUMNS
from fleetfolio.sources.schemas import FILE_TABLES
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming import ingest


def ingest_report_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    suffix: str = ".pdf"
) -> DataFrame:
    """Append new report files to the raw table and list all ingested files with content checksums."""
    raw = ingest.ingest_files(
        Warehouse.at(spark, output), get_packed_files(data_dir, "report_files"), suffix
    )
    return raw.read().select(
        "file_path", "file_size_bytes", "file_modified_at", _checksum()
    )


def ingest_library_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pattern: str = "*.pdf"
) -> DataFrame:
    """Append new library files to the raw table and list all ingested files with content checksums."""
    raw = ingest.ingest_library(
        Warehouse.at(spark, output),
        get_packed_files(data_dir, "library_files"),
        pattern,
    )
    files = raw.read().withColumnsRenamed(SOURCE_TO_LIBRARY_COLUMNS)
    return files.select("file_path", "file_modified_at", "file_size_bytes", _checksum())


def ingest_operational_feeds(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the four feeds to their raw tables and count the stored rows and versions of each record."""
    lineage_cols = [ingest.INGESTED_AT_COLUMN, ingest.SOURCE_FILE_COLUMN]
    has_lineage = F.isnotnull(ingest.INGESTED_AT_COLUMN) & F.isnotnull(
        ingest.SOURCE_FILE_COLUMN
    )
    feed_counts = []
    for name, table in ingest.ingest_feeds(
        Warehouse.at(spark, output), get_feed_paths(data_dir)
    ).items():
        raw_df = table.read()
        version_counts = count_record_versions(
            raw_df, raw_df.drop(*lineage_cols).columns, rows_with_lineage=has_lineage
        )
        feed_counts.append(version_counts.select(F.lit(name).alias("feed"), "*"))
    return union_all(feed_counts)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records that are duplicated, inconsistent, or reference an unknown facility or asset."""
    return validate_feeds(feeds(spark, data_dir))


def feed_snapshot_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None, exports: int = 2
) -> DataFrame:
    """Export each feed as a typed Parquet snapshot and return the row counts read back from storage.

    Exporting twice shows that each snapshot overwrites the previous one instead of appending to it.
    """
    warehouse = Warehouse.at(spark, output)
    tables = feeds(spark, data_dir)
    snapshots = [export_feeds(warehouse, tables) for _ in range(exports)]
    return count_table_rows(snapshots[-1], "feed")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, size and timestamp of each landed report and library file, for verifying uploads."""
    manifests = {
        table: get_packed_files(data_dir, table).manifest(spark)
        for table in FILE_TABLES
    }
    return union_all(
        [
            files.select(F.lit(table).alias("source"), "*")
            for table, files in manifests.items()
        ]
    )


def _checksum() -> Column:
    return F.sha2("file_content", 256).alias("content_sha256")
