"""Queries over the tables embedded in archived reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.documents import report_tables
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.queries.inputs import read_archived_reports, certificates
from fleetfolio.sources.tables import read_table


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table body cell, with its position and header."""
    return report_tables.cells(read_archived_reports(spark, data_dir))


def test_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests run and passed per report, and list the failed tests."""
    reports = report_tables.with_test_summary(read_archived_reports(spark, data_dir))
    return reports.filter("tests_run > 0").select(
        "file_path", *report_tables.TEST_SUMMARY_COLUMNS
    )


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's cover date as both raw text and a parsed date."""
    reports = report_tables.with_report_date(read_archived_reports(spark, data_dir))
    return reports.select("file_path", "report_date_text", "report_date")


def tolerance_lookup(
    spark: SparkSession, data_dir: str, *, feature: str = "mounting surface"
) -> DataFrame:
    """Look up the geometric tolerances for ``feature`` across all reports, citing certificate and model."""
    return report_tables.extract_tolerances(
        read_archived_reports(spark, data_dir), certificates(spark, data_dir), feature
    )


def material_specifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material of each component in each report, citing certificate and model."""
    return report_tables.extract_materials(
        read_archived_reports(spark, data_dir), certificates(spark, data_dir)
    )


def required_test_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each test's thresholds, observed readings and failure count across all reports."""
    return report_tables.summarize_test_thresholds(
        read_archived_reports(spark, data_dir)
    )


def conditional_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturers with conditional certificates and the associated failed tests."""
    return report_tables.summarize_conditional_failures(
        read_archived_reports(spark, data_dir), certificates(spark, data_dir)
    )


def latest_report_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test results in the newest report of each equipment type."""
    return report_tables.get_latest_test_summaries(
        read_archived_reports(spark, data_dir), certificates(spark, data_dir)
    )


def corrective_action_deadlines(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the corrective action deadline, failed tests and affected asset count per conditional certificate."""
    inventory = read_table(spark, data_dir, "equipment_inventory")
    return report_tables.compute_corrective_actions(
        read_archived_reports(spark, data_dir),
        certificates(spark, data_dir),
        inventory,
        as_of,
    )
