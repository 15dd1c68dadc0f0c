"""Queries that turn landed binary files into layout elements, model responses and catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.models import TextModel
from fleetfolio.operators.documents.extraction import generate_model_responses
from fleetfolio.operators.documents.figures import figure_descriptions
from fleetfolio.operators.documents.free_text import (
    extract_fields_with_corpus,
    extract_fields_with_model,
)
from fleetfolio.operators.documents.parsing import explode_elements, parse_files
from fleetfolio.operators.documents.recovery import recover_elements
from fleetfolio.operators.relational import union_all
from fleetfolio.plans.documents import CERTIFICATE_JOB, COMPONENT_JOB, DocumentJob
from fleetfolio.queries.inputs import (
    read_landed_certificates,
    read_landed_report_files,
    read_landed_reports,
    get_packed_files,
)
from fleetfolio.sources.schemas import FILE_TABLES
from fleetfolio.sources.tables import read_table
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.ingest import INGESTED_AT_COLUMN, PARSED_AT_COLUMN


def certificate_catalog_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest and parse new certification reports, and return the catalog of their 14 typed fields."""
    return _refresh_catalog(CERTIFICATE_JOB, Warehouse.at(spark, output), data_dir)


def component_catalog_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest and parse new component data sheets, and return the catalog of their four text fields."""
    return _refresh_catalog(COMPONENT_JOB, Warehouse.at(spark, output), data_dir)


def parse_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed reports into ordered layout elements, with one flagged row per unreadable file."""
    return explode_elements(parse_files(read_landed_report_files(spark, data_dir)))


def salvage_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover elements from truncated, misnamed and Word files, with one flagged row per PDF or scan."""
    tables = (*FILE_TABLES, "original_files")
    file_dfs = [
        read_table(spark, data_dir, table).withColumn("source", F.lit(table))
        for table in tables
    ]
    return recover_elements(union_all(file_dfs), "source")


def describe_figures(
    spark: SparkSession, data_dir: str, *, model: TextModel | None = None
) -> DataFrame:
    """Generate a self-contained description of each figure in the landed reports."""
    return figure_descriptions(read_landed_certificates(spark, data_dir), model)


def batch_model_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: TextModel | None = None
) -> DataFrame:
    """Prompt a text model for the certificate fields of each landed report, and store the raw responses."""
    responses = generate_model_responses(
        read_landed_reports(spark, data_dir), model=model
    )
    return Warehouse.at(spark, output).replace("model_replies", responses)


def free_text_field_extraction(
    spark: SparkSession, data_dir: str, *, model: TextModel | None = None
) -> DataFrame:
    """Extract certificate fields from the full text of each landed report, including letters without tables."""
    reports = read_landed_reports(spark, data_dir)
    return (
        extract_fields_with_model(reports, model)
        if model
        else extract_fields_with_corpus(reports)
    )


def letter_field_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract certificate fields from free-text letters, using example values from the landed reports."""
    letters = read_landed_reports(spark, data_dir, "certificate_letters")
    return extract_fields_with_corpus(
        letters, examples=read_landed_reports(spark, data_dir)
    )


def _refresh_catalog(
    job: DocumentJob, warehouse: Warehouse, data_dir: str
) -> DataFrame:
    tables = job.refresh(warehouse, get_packed_files(data_dir, "report_files"))
    return tables[job.catalog_table].drop(
        "document_text", INGESTED_AT_COLUMN, PARSED_AT_COLUMN
    )
