"""Intermediate datasets shared across queries. All are lazily evaluated."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.documents.contents import extract_document_contents
from fleetfolio.operators.documents.extraction import (
    LabelExtractor,
    decode_responses,
    with_extracted_fields,
)
from fleetfolio.operators.documents.parsing import decode_parse_trees, parse_files
from fleetfolio.operators.fleet.views import FleetViews
from fleetfolio.operators.search.chunking import get_current_chunks
from fleetfolio.plans.documents import CERTIFICATE_JOB
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.sources.files import PackedFiles, filter_files_by_glob
from fleetfolio.sources.schemas import FEEDS
from fleetfolio.sources.tables import read_table, scan_table, table_path


def certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode certificate fields from the archived model responses."""
    return decode_responses(read_table(spark, data_dir, "extraction_replies"))


def read_archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse tree and contents of each successfully parsed archived report."""
    return extract_document_contents(
        decode_parse_trees(read_table(spark, data_dir, "parsed_reports"))
    )


def read_landed_report_files(
    spark: SparkSession, data_dir: str, table: str = "report_files"
) -> DataFrame:
    """Read the landed files that have the certification report suffix."""
    return filter_files_by_glob(
        read_table(spark, data_dir, table), f"*{CERTIFICATE_JOB.suffix}"
    )


def read_landed_reports(
    spark: SparkSession, data_dir: str, table: str = "report_files"
) -> DataFrame:
    """Return the parse tree and contents of each landed certification report that can be parsed."""
    return extract_document_contents(
        parse_files(read_landed_report_files(spark, data_dir, table))
    )


def read_landed_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``read_landed_reports`` with certificate fields extracted from each report's full text."""
    return with_extracted_fields(
        read_landed_reports(spark, data_dir), extractor=LabelExtractor(limit=None)
    )


def read_library_chunks(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> DataFrame:
    """Return the prepared library's latest chunks, optionally using only files modified earlier than ``before``."""
    documents = scan_table(spark, data_dir, "prepared_documents")
    return get_current_chunks(
        documents.filter(documents.file_modified_at < before) if before else documents
    )


def get_packed_files(data_dir: str, table: str) -> PackedFiles:
    return PackedFiles(table_path(data_dir, table))


def get_feed_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in FEEDS}


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in FEEDS}


def build_fleet_views(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> FleetViews:
    """Build the fleet views from the input feeds and archived certificates."""
    return FleetViews(
        partial(read_table, spark, data_dir), certificates(spark, data_dir), as_of
    )
