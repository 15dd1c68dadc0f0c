"""Build the catalog of reports and their extracted fields, and the tables derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let
from fleetfolio.functions.json_text import parse_strict_json, json_string
from fleetfolio.operators.documents.extraction import Extractor, LabelExtractor
from fleetfolio.operators.documents.field_sets import CERTIFICATE_FIELD_SET, FieldSet
from fleetfolio.operators.relational import with_column_evaluated_once

DOCUMENT_COLUMNS = (
    "file_path",
    "file_name",
    "document_text",
    "num_pages",
    "num_tables",
    "num_figures",
)
EQUIPMENT_IDENTITY = ("equipment_name", "model_number", "manufacturer")


def join_extracted_fields(
    df: DataFrame,
    certificates: DataFrame,
    fields: Sequence[str] = CERTIFICATE_FIELD_SET.names,
) -> DataFrame:
    """Left join previously extracted fields on ``file_path``. Unmatched rows get nulls."""
    return df.join(certificates.selectExpr("file_path", *fields), "file_path", "left")


def catalog(
    documents: DataFrame, field_set: FieldSet, *passthrough_cols: str
) -> DataFrame:
    """Return one row per document with its text, page, table and figure counts, and extracted fields."""
    return documents.selectExpr(*DOCUMENT_COLUMNS, *field_set.names, *passthrough_cols)


def explode_tables(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per table in each document, with its index and HTML source."""
    return _explode_entries(
        documents, "table_contents", "table_index", "table_html", passthrough_cols
    )


def explode_figures(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per figure in each document, with its index and description."""
    return _explode_entries(
        documents,
        "figure_descriptions",
        "figure_index",
        "figure_description",
        passthrough_cols,
    )


def compliance_standards(certificates: DataFrame) -> DataFrame:
    """Count reports per manufacturer, model and compliance standard."""
    standards = F.array_remove(
        F.array_distinct(
            F.transform(_parse_string_list(F.col("compliance_standards")), _trim)
        ),
        "",
    )
    model_standards = certificates.filter("model_number IS NOT NULL").withColumn(
        "standard", F.explode(standards)
    )
    return model_standards.groupBy("manufacturer", "model_number", "standard").agg(
        F.count("*").alias("reports"),
        F.max("certification_id").alias("certification_id"),
    )


def compute_extraction_agreement(
    documents: DataFrame,
    extracted: DataFrame,
    field_set: FieldSet = CERTIFICATE_FIELD_SET,
    reference_extractor: Extractor | None = None,
) -> DataFrame:
    """Count, per field, how often a model's ``extracted`` value matches the reference value in the document.

    Reference values are extracted before the join to avoid shuffling the document text.
    """

    def build_counts_sql(name: str) -> str:
        extracted_col = f"`{name}`"
        reference_col = f"printed.`{name}`"
        outcomes = {
            "agree": f"{extracted_col} = {reference_col}",
            "differ": f"{extracted_col} != {reference_col}",
            "only_extracted": f"{extracted_col} IS NOT NULL AND {reference_col} IS NULL",
            "only_printed": f"{extracted_col} IS NULL AND {reference_col} IS NOT NULL",
            "neither": f"{extracted_col} IS NULL AND {reference_col} IS NULL",
        }
        counts = ", ".join(
            f"count_if({condition}) AS {outcome}"
            for outcome, condition in outcomes.items()
        )
        return f"struct('{name}' AS field, {counts})"

    reference = with_column_evaluated_once(
        documents,
        "printed",
        (reference_extractor or LabelExtractor())(F.col("document_text"), field_set),
    )
    joined = join_extracted_fields(
        reference.select("file_path", "printed"), extracted, field_set.names
    )
    field_counts = F.array(
        *[F.expr(build_counts_sql(name)) for name in field_set.names]
    )
    return joined.agg(field_counts.alias("fields")).select(F.inline("fields"))


def _explode_entries(
    documents: DataFrame,
    array_col: str,
    index_col: str,
    value_col: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    exploded = documents.select(
        "*", F.posexplode(array_col).alias(index_col, value_col)
    )
    return exploded.selectExpr(
        "file_path", index_col, "file_name", value_col, *passthrough_cols
    )


def _parse_string_list(text: Column) -> Column:
    """Parse a JSON array of strings, falling back to splitting the text on commas."""
    strings = F.transform(
        F.when(text.contains("["), parse_strict_json(text, "array<variant>")),
        json_string,
    )
    return let(
        strings,
        lambda items: F.when(F.forall(items, F.isnotnull), items).otherwise(
            F.split(text, ",")
        ),
    )


def _trim(text: Column) -> Column:
    return F.trim(text)
