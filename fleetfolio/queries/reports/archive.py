"""Queries over archived reports, parsed by an external service with fields extracted by an external model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.operators.documents import catalog
from fleetfolio.operators.documents.extraction import build_document_prompts
from fleetfolio.operators.documents.field_sets import (
    CERTIFICATE_FIELD_SET,
    COMPONENT_FIELD_SET,
)
from fleetfolio.operators.documents.parsing import decode_parse_trees, get_failed_files
from fleetfolio.operators.text_classifier import apply_rules, learn_rules
from fleetfolio.queries.inputs import read_archived_reports, certificates
from fleetfolio.sources.tables import read_table, stream_table
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.documents import append_report_contents
from fleetfolio.streaming.ingest import PARSED_AT_COLUMN

LEARNED_FIELDS = ("equipment_type", "certification_status", "voltage_rating")
FIELD_TRAINING_CUTOFF = datetime(2025, 9, 1, tzinfo=UTC)


def report_contents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the text, counts, tables and figure descriptions of newly parsed reports and return the full table."""
    table = append_report_contents(
        Warehouse.at(spark, output), stream_table(spark, data_dir, "parsed_reports")
    )
    return table.read().drop(
        "file_size_bytes", "ingested_at", "parsed", PARSED_AT_COLUMN
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived reports that failed to parse, with their errors, so they can be resubmitted."""
    return get_failed_files(
        decode_parse_trees(read_table(spark, data_dir, "parsed_reports")), "ingested_at"
    )


def write_clustered_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    by: str = "file_name"
) -> DataFrame:
    """Write the reports clustered on column ``by`` and list the data file containing each report."""
    clustered_df = Warehouse.at(spark, output).replace_clustered(
        "clustered_reports", read_archived_reports(spark, data_dir), [by]
    )
    return clustered_df.selectExpr(
        "file_path",
        "file_name",
        "length(document_text) AS text_length",
        "_metadata.file_name AS data_file",
    )


def extraction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model prompts for extracting certificate and component fields from each report."""
    return build_document_prompts(
        read_archived_reports(spark, data_dir),
        CERTIFICATE_FIELD_SET,
        COMPONENT_FIELD_SET,
    )


def decode_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the 14 typed fields in each model response. Malformed responses are retained and flagged."""
    return certificates(spark, data_dir)


def certificate_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per successfully parsed report, with its text and extracted fields."""
    reports = catalog.join_extracted_fields(
        read_archived_reports(spark, data_dir), certificates(spark, data_dir)
    )
    return Warehouse.at(spark, output).replace(
        "archive_catalog",
        catalog.catalog(reports, CERTIFICATE_FIELD_SET, "ingested_at"),
    )


def table_specifications(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per table in each report, with the report's equipment identifiers."""
    tables = catalog.explode_tables(
        _read_reports_with_equipment(spark, data_dir), *catalog.EQUIPMENT_IDENTITY
    )
    return Warehouse.at(spark, output).replace("archive_tables", tables)


def figure_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per figure description in each report, with the report's equipment identifiers."""
    figures = catalog.explode_figures(
        _read_reports_with_equipment(spark, data_dir), *catalog.EQUIPMENT_IDENTITY
    )
    return Warehouse.at(spark, output).replace("archive_figures", figures)


def model_compliance_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compliance standards for each certified equipment model."""
    return catalog.compliance_standards(certificates(spark, data_dir))


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field agreement between model-extracted values and those on the report's cover page."""
    return catalog.compute_extraction_agreement(
        read_archived_reports(spark, data_dir), certificates(spark, data_dir)
    )


def learned_field_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_until: datetime = FIELD_TRAINING_CUTOFF
) -> DataFrame:
    """Predict type, status and voltage for newer reports, training on the model responses for older ones."""
    reports = read_archived_reports(spark, data_dir)
    before_cutoff = F.col("ingested_at") < trained_until
    training_df = catalog.join_extracted_fields(
        reports.filter(before_cutoff), certificates(spark, data_dir), LEARNED_FIELDS
    )
    rules = learn_rules(training_df, "document_text", LEARNED_FIELDS)
    return apply_rules(
        rules,
        reports.filter(~before_cutoff),
        ["file_path"],
        "document_text",
        LEARNED_FIELDS,
    )


def _read_reports_with_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.join_extracted_fields(
        read_archived_reports(spark, data_dir),
        certificates(spark, data_dir),
        catalog.EQUIPMENT_IDENTITY,
    )
