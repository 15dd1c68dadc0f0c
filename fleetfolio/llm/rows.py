"""Pass input rows through an operator without name collisions with its internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or duplicated. Rows with the same ID and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def whole_text(text: Column | str) -> Column:
    """Sanitize text so Python can always decode it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a single ``row`` struct and add ``working_cols`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()]
    )


def unpack_rows(rows: DataFrame, *kept: str, **computed_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``kept`` and ``computed_cols``, replacing columns of the same name."""
    result_cols = {name: F.col(name) for name in kept} | {
        name: column.alias(name) for name, column in computed_cols.items()
    }
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(*(original_cols | result_cols).values())
