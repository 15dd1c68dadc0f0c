"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory and returns a DataFrame. All other parameters are
keyword arguments with defaults. Queries that write tables take an ``output`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

# Default as-of date for computing statuses and deadlines.
REPORTING_DATE = date(2026, 2, 17)
