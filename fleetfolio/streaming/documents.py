"""Append-only document stages that process new upstream rows. All are stateless and shuffle-free."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.documents.contents import extract_document_contents
from fleetfolio.operators.documents.parsing import (
    Parser,
    decode_parse_trees,
    parse_files,
)
from fleetfolio.operators.quality import enforce_rules
from fleetfolio.operators.search.chunking import CHUNK_RULES
from fleetfolio.sources.warehouse import AppendResult, Warehouse
from fleetfolio.streaming.ingest import (
    INGEST_DATE_COLUMN,
    PARSED_AT_COLUMN,
    PROCESSED_AT_COLUMN,
    with_audit_timestamps,
)

CHUNK_TABLE = "search_chunks"


def append_report_contents(
    warehouse: Warehouse, parsed_reports_df: DataFrame
) -> AppendResult:
    """Append the parse tree and contents of each report that the parsing service returned without errors."""
    contents_df = extract_document_contents(decode_parse_trees(parsed_reports_df))
    return warehouse.append(
        "report_contents",
        contents_df.withColumn(PARSED_AT_COLUMN, F.current_timestamp()),
    )


def append_parsed_library(
    warehouse: Warehouse, raw_table: AppendResult, parser: Parser | None = None
) -> AppendResult:
    """Append new raw library rows with their parse trees, including files that failed to parse."""
    parsed_df = parse_files(raw_table.stream(), parser, content="content", path="path")
    return warehouse.append("parsed_library", parsed_df, [INGEST_DATE_COLUMN])


def append_chunks(warehouse: Warehouse, chunks_df: DataFrame) -> AppendResult:
    """Append chunks that pass the quality rules. The result's ``observed`` counts dropped chunks per rule."""
    valid_df = enforce_rules(chunks_df, CHUNK_RULES)
    return warehouse.append(
        CHUNK_TABLE,
        with_audit_timestamps(valid_df, PROCESSED_AT_COLUMN),
        [INGEST_DATE_COLUMN],
    )
