"""Strict JSON parsing for responses from external services."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetfolio.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_strict_json(text: Column | str, data_type: str) -> Column:
    """Parse the text as exactly one JSON value of type ``data_type``, returning null for any other input.

    Plain ``from_json`` ignores trailing content and returns partial results for malformed values. Wrapping the
    input in an envelope makes both cases fail before the parser reaches a closing sentinel. The sentinel is the
    input's hash, so it cannot be forged, and input that closes and reopens the envelope is caught by its extra key.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"parts":{"values":['), text, F.lit('],"'), sentinel, F.lit('":[]}}')
    )
    decoded = F.from_json(
        envelope,
        f"parts map<string, array<{data_type}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        keys_match = F.map_keys(parsed["parts"]) == F.array(F.lit("values"), sentinel)
        values = F.get(F.map_values(parsed["parts"]), 0)
        return F.when(
            parsed["unreadable"].isNull() & keys_match & (F.array_size(values) == 1),
            values[0],
        )

    return let(decoded, extract_single_value)


def extract_json_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object into a struct of doubles. Missing or non-numeric values become null."""
    return F.from_json(
        text,
        StructType([StructField(key, DoubleType()) for key in keys]),
        _STRICT_JSON_OPTIONS,
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Other types, including numeric strings, become null."""
    return F.when(
        F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string. Other types become null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
