"""Export the operational feeds as typed Parquet snapshots and compute table row counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetfolio.operators.relational import union_all
from fleetfolio.session import with_settings
from fleetfolio.sources.schemas import FEED_SCHEMAS
from fleetfolio.sources.warehouse import Warehouse

# Only the DataSource V2 Parquet reader can push COUNT down to the file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns. Dates and timestamps may be ISO strings; nulls are preserved."""
    return df.select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
    )


def export_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each feed's snapshot and return the snapshots read back from storage."""
    return warehouse.replace_all(
        {name: cast_to_schema(df, FEED_SCHEMAS[name]) for name, df in feeds.items()}
    )


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the row count of each table, with the table name in ``name_col``."""
    # A pushed-down COUNT is null for an empty table. Spark assumes it is non-null and would optimize away a COALESCE.
    row_count = F.greatest(F.count("*"), F.lit(0)).alias("row_count")
    return union_all(
        [df.agg(F.lit(name).alias(name_col), row_count) for name, df in tables.items()]
    )


def count_stored_table_rows(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Run ``count_table_rows`` on unfiltered warehouse tables, using Parquet footers instead of a full scan."""
    session = with_settings(warehouse.spark, AGGREGATE_PUSHDOWN_SETTINGS)
    pushdown_dfs = {
        name: session.read.schema(df.schema).parquet(warehouse.path(name))
        for name, df in tables.items()
    }
    # A union uses the session of its first input, so the result stays in the caller's session.
    return (
        count_table_rows(tables, name_col)
        .limit(0)
        .union(count_table_rows(pushdown_dfs, name_col))
    )
