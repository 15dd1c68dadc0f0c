"""Query the HTML tables inside reports: cells, tolerances, materials, test results and dates.

All of a report's tables are stored in a single row, so per-report computations need no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import exact, markup
from fleetfolio.functions.arrays import let, lookup_by_name
from fleetfolio.functions.dates import parse_iso_date
from fleetfolio.functions.status import CONDITIONAL, PASS
from fleetfolio.functions.text import (
    NUMBER,
    UNSIGNED_NUMBER,
    ascii_lower,
    extract_number,
)
from fleetfolio.operators.documents.catalog import join_extracted_fields
from fleetfolio.operators.fleet.assets import PRODUCT_LINE_KEY
from fleetfolio.operators.relational import (
    with_column_evaluated_once,
    get_top_row_per_key,
    lookup_join,
)

ROW_KEY = ("file_path", "table_index", "row_index")
CITATION_COLUMNS = ("certification_id", "model_number")
TEST_SUMMARY_COLUMNS = (
    "tests_run",
    "tests_passed",
    "tests_failed",
    "pass_rate",
    "failed_tests",
)

# Output column name to source header mappings for each report table.
COVER_HEADERS = {"label": "Field", "value": "Value"}
TOLERANCE_HEADERS = {
    "feature": "Feature",
    "tolerance_type": "Tolerance Type",
    "symbol": "Symbol",
    "tolerance_text": "Value",
    "datum_ref": "Datum Ref",
    "status": "Status",
}
MATERIAL_HEADERS = {
    "component": "Component",
    "material": "Material",
    "grade": "Grade/Spec",
    "thickness": "Thickness (mm)",
    "hardness": "Hardness",
}
TEST_HEADERS = {
    "test_name": "Test Name",
    "measured": "Measured Value",
    "threshold": "Threshold",
    "result": "Result",
}


def map_body_rows(
    row_mapper: Callable[[Column, Column, Column, Column], Column],
    required_headers: Sequence[str] = (),
    tables: Column | str = "table_contents",
) -> Column:
    """Apply ``row_mapper(table_index, row_index, headers, cells)`` to each body row and return a flat array.

    The first row of each table is its header. Tables missing a required header are not parsed any further.
    """

    def map_table(table: Column, table_index: Column) -> Column:
        def map_rows(headers: Column) -> Column:
            rows = F.transform(
                F.slice(markup.inner_html(table, "tr"), 2, F.octet_length(table)),
                markup.row_cells,
            )
            has_headers = _all_of(
                [F.array_contains(headers, header) for header in required_headers]
            )
            return F.when(
                has_headers,
                F.transform(
                    rows,
                    lambda row, row_index: row_mapper(
                        table_index, row_index, headers, row
                    ),
                ),
            )

        return let(markup.row_cells(markup.first_inner_html(table, "tr")), map_rows)

    return F.flatten(
        F.array_compact(
            F.transform(F.transform(tables, markup.without_hidden), map_table)
        )
    )


def cells(documents: DataFrame) -> DataFrame:
    """Return one row per body cell with its column header, which is null if the header row is too short."""
    visible_tables = F.transform("table_contents", markup.without_hidden)
    tables = documents.select(
        "file_path", F.posexplode(visible_tables).alias("table_index", "source")
    )
    return (
        with_column_evaluated_once(
            tables,
            "grid",
            F.transform(markup.inner_html(F.col("source"), "tr"), markup.row_cells),
        )
        .selectExpr(
            "file_path",
            "table_index",
            "get(grid, 0) AS headers",
            "slice(grid, 2, array_size(grid)) AS body",
        )
        .selectExpr("*", "posexplode(body) AS (row_index, cells)")
        .selectExpr("*", "posexplode(cells) AS (column_index, value)")
        .selectExpr(
            *ROW_KEY, "column_index", "get(headers, column_index) AS header", "value"
        )
    )


def extract_table_records(headers: Mapping[str, str], *required_fields: str) -> Column:
    """Extract a report's body rows that have all ``required_fields``, as structs with the keys of ``headers``.

    Headers must match exactly. If a header is duplicated, the leftmost column is used.
    """

    def build_record(
        table_index: Column, row_index: Column, source_headers: Column, row: Column
    ) -> Column:
        values = {
            name: lookup_by_name(source_headers, row, header)
            for name, header in headers.items()
        }
        fields = {"table_index": table_index, "row_index": row_index, **values}
        is_complete = _all_of([values[name].isNotNull() for name in required_fields])
        return F.when(
            is_complete,
            F.struct(*[value.alias(name) for name, value in fields.items()]),
        )

    return F.array_compact(
        map_body_rows(build_record, [headers[name] for name in required_fields])
    )


def extract_tolerances(
    documents: DataFrame, certificates: DataFrame, feature: str
) -> DataFrame:
    """Extract tolerances, with citations, for features whose name contains ``feature`` (case-insensitive)."""
    tolerances = documents.select(
        "file_path", F.inline(extract_table_records(TOLERANCE_HEADERS, "feature"))
    )
    matched = tolerances.filter(
        ascii_lower("feature").contains(ascii_lower(F.lit(feature)))
    )
    tolerance_mm = extract_number("tolerance_text", f"±({UNSIGNED_NUMBER}) mm").alias(
        "tolerance_mm"
    )
    return join_extracted_fields(matched, certificates, CITATION_COLUMNS).select(
        *ROW_KEY,
        *CITATION_COLUMNS,
        "feature",
        "tolerance_type",
        "symbol",
        "tolerance_text",
        tolerance_mm,
        "datum_ref",
        "status",
    )


def extract_materials(documents: DataFrame, certificates: DataFrame) -> DataFrame:
    """Extract each component's material, grade, thickness and hardness, with citations."""
    materials = documents.select(
        "file_path",
        F.inline(extract_table_records(MATERIAL_HEADERS, "component", "material")),
    )
    thickness_mm = extract_number("thickness", f"({UNSIGNED_NUMBER})").alias(
        "thickness_mm"
    )
    return join_extracted_fields(materials, certificates, CITATION_COLUMNS).select(
        *ROW_KEY,
        *CITATION_COLUMNS,
        "component",
        "material",
        "grade",
        thickness_mm,
        "hardness",
    )


def summarize_test_thresholds(documents: DataFrame) -> DataFrame:
    """Aggregate report, run and failure counts and the range of readings by test and threshold."""
    tests = documents.select(
        "file_path", F.inline(extract_table_records(TEST_HEADERS, "test_name"))
    )
    reading = extract_number("measured", f"({NUMBER})(?: .*)?")
    return tests.groupBy("test_name", "threshold").agg(
        F.count_distinct("file_path").alias("reports"),
        F.count("*").alias("tests_run"),
        F.count_if(has_failed(F.col("result"))).alias("tests_failed"),
        F.min(reading).alias("min_reading"),
        F.max(reading).alias("max_reading"),
    )


def with_test_summary(documents: DataFrame) -> DataFrame:
    """Add test counts, pass rate and failed test names. All are null for a report without tests.

    Pass/fail comes from the reported result; it is never derived from the reading and its threshold.
    """

    def summarize_tests(tests: Column) -> Column:
        failed_tests = F.array_sort(
            F.filter(tests, lambda test: has_failed(test["result"]))["test_name"]
        )
        test_count = F.array_size(tests).cast("long")
        return F.when(
            test_count > 0,
            F.struct(test_count.alias("run"), failed_tests.alias("failed")),
        )

    return (
        with_column_evaluated_once(
            documents,
            "_tests",
            let(extract_table_records(TEST_HEADERS, "test_name"), summarize_tests),
        )
        .withColumn("tests_run", F.col("_tests.run"))
        .withColumn("tests_failed", F.array_size("_tests.failed").cast("long"))
        .withColumn("tests_passed", F.expr("tests_run - tests_failed"))
        .withColumn("pass_rate", F.expr(exact.percentage("tests_passed", "tests_run")))
        .withColumn("failed_tests", F.col("_tests.failed"))
        .drop("_tests")
    )


def with_report_date(documents: DataFrame) -> DataFrame:
    """Add the first report date on the cover as raw text and as a date (null unless it is a valid ISO date)."""
    date_rows = F.filter(
        extract_table_records(COVER_HEADERS, "label"),
        lambda row: ascii_lower(row["label"]) == "report date",
    )
    with_date_text = with_column_evaluated_once(
        documents, "report_date_text", F.get(date_rows, 0)["value"]
    )
    return with_date_text.withColumn("report_date", parse_iso_date("report_date_text"))


def summarize_conditional_failures(
    documents: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Aggregate conditional certificates and their distinct failed tests by manufacturer."""
    reports = _join_conditional_certificates(with_test_summary(documents), certificates)
    failures = reports.select(
        "manufacturer",
        "certification_id",
        F.posexplode_outer("failed_tests").alias("nth", "test"),
    )
    return failures.groupBy("manufacturer").agg(
        F.count_if(F.zeroifnull("nth") == 0).alias("conditional_reports"),
        F.sort_array(F.collect_set("certification_id")).alias("certification_ids"),
        F.count("test").alias("tests_failed"),
        F.sort_array(F.collect_set("test")).alias("failed_tests"),
    )


def get_latest_test_summaries(
    documents: DataFrame, certificates: DataFrame
) -> DataFrame:
    """The test summary of each equipment type's most recently dated report."""
    summaries = with_test_summary(
        with_report_date(documents).filter("report_date IS NOT NULL")
    )
    enriched = join_extracted_fields(
        summaries, certificates, ["equipment_type", *CITATION_COLUMNS]
    ).filter("equipment_type IS NOT NULL")
    reports = enriched.select(
        "equipment_type",
        "file_path",
        "report_date",
        *CITATION_COLUMNS,
        *TEST_SUMMARY_COLUMNS,
    )
    return get_top_row_per_key(
        reports, ["equipment_type"], ["report_date", "file_path"]
    )


def compute_corrective_actions(
    documents: DataFrame,
    certificates: DataFrame,
    inventory: DataFrame,
    as_of: date,
    days_allowed: int = 90,
) -> DataFrame:
    """Return the corrective action due date, failed tests and affected asset count per conditional certificate."""
    reports = _join_conditional_certificates(
        with_test_summary(with_report_date(documents)), certificates
    )
    asset_counts = inventory.groupBy(*PRODUCT_LINE_KEY).agg(
        F.count_distinct("asset_id").alias("affected_assets")
    )
    due_date = F.date_add("report_date", days_allowed)
    return lookup_join(reports, asset_counts, PRODUCT_LINE_KEY).select(
        "file_path",
        "certification_id",
        *PRODUCT_LINE_KEY,
        due_date.alias("due_date"),
        (due_date < as_of).alias("overdue"),
        F.coalesce("failed_tests", F.array()).alias("failed_tests"),
        F.zeroifnull("affected_assets").alias("affected_assets"),
    )


def _join_conditional_certificates(
    documents: DataFrame, certificates: DataFrame
) -> DataFrame:
    conditional = certificates.filter(F.col("certification_status") == CONDITIONAL)
    return documents.join(
        conditional.select("file_path", "certification_id", *PRODUCT_LINE_KEY),
        "file_path",
    )


def has_failed(result: Column) -> Column:
    return ~result.eqNullSafe(PASS)


def _all_of(conditions: list[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))
