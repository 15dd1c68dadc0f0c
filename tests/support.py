"""Helpers for building small inputs and comparing results."""

import json
import os
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetfolio.operators.documents.extraction import decode_responses
from fleetfolio.operators.search.embedding import HASHING_EMBEDDER, Embedder
from fleetfolio.plans.documents import CERTIFICATE_JOB
from fleetfolio.queries.statements import sql_statements
from fleetfolio.sources.schemas import SCHEMAS


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the query's reference SQL in DuckDB against the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql_statements()[query_name]).to_arrow_table()


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_input_file(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        table_dir / "_arriving",
    )
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4()}.parquet")


def make_html_page(*blocks: str) -> str:
    """Build a single-page HTML document."""
    return f"<html><section>{''.join(blocks)}</section></html>"


def make_html_table(*rows: Sequence[str]) -> str:
    html_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table>{''.join(f'<tr>{html_row}</tr>' for html_row in html_rows)}</table>"


def make_cover_table(fields: dict[str, str]) -> str:
    return make_html_table(["Field", "Value"], *fields.items())


def make_files_df(
    spark: SparkSession, contents_by_path: dict[str, str | bytes]
) -> DataFrame:
    return table(
        spark,
        "report_files",
        [
            {"file_path": path, "file_content": content}
            for path, content in contents_by_path.items()
        ],
    )


def reports(spark: SparkSession, contents_by_path: dict[str, str]) -> DataFrame:
    return CERTIFICATE_JOB.read(make_files_df(spark, contents_by_path))


def certificates(spark: SparkSession, payloads: Sequence[dict]) -> DataFrame:
    responses = [
        {"file_path": f"/{i}.pdf", "reply": json.dumps(payload)}
        for i, payload in enumerate(payloads)
    ]
    return decode_responses(table(spark, "extraction_replies", responses))


def make_prepared_document(
    path: str, version: int, *chunks: tuple[str | None, str | None]
) -> dict:
    """Build a chunking service result for one file version from (chunk ID, text) pairs."""
    document = {
        "contents": [
            {"chunk_id": chunk_id, "chunk_to_embed": text} for chunk_id, text in chunks
        ]
    }
    modified_at = datetime(2026, 1, version, tzinfo=UTC)
    return {
        "file_path": path,
        "file_modified_at": modified_at,
        "prepared_doc": json.dumps({"document": document}),
    }


def make_counting_embedder(spark: SparkSession) -> tuple[Embedder, Accumulator]:
    """Wrap the default embedder and return it with an accumulator that counts its input texts."""
    text_count = spark.sparkContext.accumulator(0)

    def embed(texts):
        text_count.add(len(texts))
        return HASHING_EMBEDDER.load()(texts)

    return replace(HASHING_EMBEDDER, load=lambda: embed), text_count


def make_failing_embedder() -> Embedder:
    def load():
        raise ConnectionError("the model is down")

    return replace(HASHING_EMBEDDER, load=load)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict, asserting that the keys are unique."""
    pairs = [(row[key], row[value]) for row in collect_records(df.select(key, value))]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, in any order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    columns = sorted(actual.column_names)
    assert columns == sorted(expected.column_names), set(columns) ^ set(
        expected.column_names
    )
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, data.select(columns).to_pylist()))
        for data in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:1]}, {len(missing)} missing: {missing[:1]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.13g}") if isinstance(value, float) else value
