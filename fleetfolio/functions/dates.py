"""Date expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(utc_date(timestamp), "week")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD date (year 1 or later), returning null for invalid input."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")
