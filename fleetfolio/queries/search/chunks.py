"""Queries that split documents into validated search chunks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.documents.contents import summarize_documents
from fleetfolio.operators.quality import build_rule_report
from fleetfolio.operators.relational import compute_change_feed
from fleetfolio.operators.search import chunking
from fleetfolio.plans.search import refresh_chunks
from fleetfolio.queries.inputs import (
    read_archived_reports,
    read_library_chunks,
    get_packed_files,
)
from fleetfolio.sources.files import SOURCE_TO_LIBRARY_COLUMNS
from fleetfolio.sources.tables import read_table, stream_table
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.documents import append_chunks, append_parsed_library
from fleetfolio.streaming.ingest import (
    INGEST_DATE_COLUMN,
    PROCESSED_AT_COLUMN,
    ingest_library,
)

# Default timestamp of the baseline snapshot used for change detection.
LAST_SYNC = datetime(2025, 10, 1, tzinfo=UTC)


def search_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the end-to-end search pipeline on new library files, and return the stored chunks."""
    chunk_table = refresh_chunks(
        Warehouse.at(spark, output), get_packed_files(data_dir, "library_files")
    )
    return chunk_table.read().drop(PROCESSED_AT_COLUMN, INGEST_DATE_COLUMN)


def parse_library_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest and parse new library files, and return each file's title, size and text, including failed files."""
    warehouse = Warehouse.at(spark, output)
    parsed_table = append_parsed_library(
        warehouse,
        ingest_library(warehouse, get_packed_files(data_dir, "library_files")),
    )
    return summarize_documents(
        parsed_table.read().withColumnsRenamed(SOURCE_TO_LIBRARY_COLUMNS),
        "file_path",
        "file_size_bytes",
    )


def chunk_reports(
    spark: SparkSession, data_dir: str, *, size: int = 1000, overlap: int = 100
) -> DataFrame:
    """Split the archived reports into overlapping chunks, each with its source pages."""
    return chunking.chunk_documents(
        read_archived_reports(spark, data_dir), size=size, overlap=overlap
    )


def search_chunks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append searchable chunks from new chunking service results, and return all stored chunks."""
    entries = chunking.explode_prepared_entries(
        stream_table(spark, data_dir, "prepared_documents")
    )
    return (
        append_chunks(Warehouse.at(spark, output), entries)
        .read()
        .drop("entry_index", PROCESSED_AT_COLUMN, INGEST_DATE_COLUMN)
    )


def chunk_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunking service entries that pass and fail each data quality rule."""
    entries = chunking.explode_prepared_entries(
        read_table(spark, data_dir, "prepared_documents")
    )
    return build_rule_report(entries, chunking.CHUNK_RULES)


def chunk_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = LAST_SYNC
) -> DataFrame:
    """Return the chunks inserted, updated or deleted by file versions dated at or after ``since``."""
    old_chunks = read_library_chunks(spark, data_dir, before=since)
    new_chunks = read_library_chunks(spark, data_dir)
    return compute_change_feed(
        old_chunks, new_chunks, "chunk_id", chunking.CHUNK_CONTENT
    ).selectExpr(
        "chunk_id",
        "change_type",
        "old.chunk_to_embed AS old_text",
        "new.chunk_to_embed AS new_text",
    )
