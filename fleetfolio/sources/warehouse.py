"""A directory of named Parquet tables that jobs replace or append to."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetfolio.session import new_work_dir, run_concurrently
from fleetfolio.sources.folders import Location
from fleetfolio.sources.scratch import ScratchSpace
from fleetfolio.sources.tables import repartition_if_needed, stream_parquet
from fleetfolio.streaming.triggers import run_available_now

CLUSTERED_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class AppendResult:
    """A handle to an append-only table after a run, with the totals of that run's observed metrics."""

    spark: SparkSession
    path: str
    schema: StructType
    observed: Counter

    def read(self) -> DataFrame:
        """Read the full table, including rows from earlier runs."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream the table to a downstream stage, which receives each committed row once."""
        return repartition_if_needed(
            stream_parquet(self.spark, self.path, self.schema), self.read()
        )


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables stored at ``<root>/<name>``, readable from any Spark session."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at ``root``, defaulting to a new one in the session's shared directory."""
        return cls(spark, str(root or new_work_dir(spark, "warehouse")).rstrip("/"))

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back.

        The new version is fully staged before it is swapped in. The old one is kept under ``_replaceable``.
        Only tables created by this method can be replaced. Anything else at the path raises ``FileExistsError``.
        """
        path = self.path(name)
        marker = Location(self.spark, f"{self.root}/_replaceable/{name}")
        if not marker.exists():
            if Location(self.spark, path).exists():
                raise FileExistsError(f"{path} is not a table that may be replaced")
            marker.write_text("")
        prefix = f"{marker.uri}-{uuid.uuid4().hex}"
        target, staging, backup = (
            Location(self.spark, uri)
            for uri in (path, f"{prefix}.draft", f"{prefix}.old")
        )
        df.write.parquet(staging.uri)
        if target.exists():
            target.move_to(backup)
        staging.move_to(target)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``replace`` concurrently for several independent tables."""
        return run_concurrently(
            self.spark,
            {name: partial(self.replace, name, df) for name, df in tables.items()},
        )

    def replace_clustered(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[Column | str],
        num_files: int | None = None,
    ) -> DataFrame:
        """Like ``replace``, but range-partition and sort the data files on ``cluster_by``.

        This lets lookups skip files using Parquet statistics. The input is materialized once, and its
        size on disk determines the default number of files.
        """
        with ScratchSpace(self.spark, "unclustered") as scratch:
            df = scratch.store(df)
            num_files = num_files or max(
                2, math.ceil(scratch.size_bytes() / CLUSTERED_FILE_BYTES)
            )
            return self.replace(
                name,
                df.repartitionByRange(num_files, *cluster_by).sortWithinPartitions(
                    *cluster_by
                ),
            )

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> AppendResult:
        """Append new rows from ``stream_df`` exactly once, even after a failed run, then stop."""
        writer = stream_df.writeStream.format("parquet").option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        metrics = run_available_now(
            writer.option("checkpointLocation", f"{self.root}/_progress/{name}")
        )
        return AppendResult(self.spark, self.path(name), stream_df.schema, metrics)
