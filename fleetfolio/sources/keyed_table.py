"""Merge-on-read upserts for plain Parquet, where Spark does not support MERGE.

Each write adds a delta directory containing only the changed rows, then commits a small versioned state
file listing the table's directories. Readers resolve each key to its latest version. Files are never
overwritten or deleted, so an interrupted write leaves the table unchanged. Rows are clustered by a hash
bucket of their key, so that Parquet statistics let a small batch skip nearly all of a large table.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetfolio.operators.relational import (
    get_top_row_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from fleetfolio.session import cached
from fleetfolio.sources.folders import Location
from fleetfolio.sources.warehouse import Warehouse

DELETED_COLUMN = "_deleted"
VERSION_COLUMN = "_version"
BUCKET_COLUMN = "_bucket"
N_BUCKETS = 4096
MAX_FOLDERS = 8


class TableNotFound(LookupError):
    """The table was never created, or has been dropped."""


class KeyedTable:
    """A table with one row per key and null-safe key matching. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.path = warehouse.path(name)

    def exists(self) -> bool:
        return self._latest()[1] is not None

    def create_if_missing(
        self, schema: StructType, keys: Sequence[str], properties: Mapping | None = None
    ) -> "KeyedTable":
        """Create an empty table if it does not already exist."""
        version, state = self._latest()
        if state is None:
            self._publish(version + 1, _create_initial_state(schema, keys, properties))
        return self

    def create(
        self, df: DataFrame, keys: Sequence[str], properties: Mapping | None = None
    ) -> None:
        """Create or replace the table from ``df``, which must have unique keys."""
        version = self._latest()[0] + 1
        state = _create_initial_state(df.schema, keys, properties)
        self._publish(version, {**state, "folders": [self._write(df, state, version)]})

    def drop(self) -> None:
        """Mark the table as dropped, if it exists. File cleanup is left to the storage retention policy."""
        version, state = self._latest()
        if state is not None:
            self._publish(version + 1, None)

    def describe(self) -> dict:
        """Return the table's ID, keys, schema, properties, active directories and last committed micro-batch ID."""
        return self._existing()[1]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._current(self.describe())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching the keys in ``df``, using bucket pruning where it helps."""
        state = self.describe()
        if not state["folders"] or state.get("buckets") != N_BUCKETS:
            return self._current(state)
        buckets = [
            bucket for (bucket,) in df.select(_bucket_expr(state)).distinct().collect()
        ]
        bucket_filter = F.expr(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
        )
        # Filtering on a large fraction of the buckets would not skip any data.
        return self._current(
            state, bucket_filter if 4 * len(buckets) < N_BUCKETS else None
        )

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, only_new: bool = False
    ) -> None:
        """Upsert ``df``, which must have unique keys. A row with ``_deleted`` set to true deletes its key.

        Set ``only_new`` only if none of the keys exist in the table; readers then skip checking for replaced rows.
        """
        version, state = self._existing()
        state["folders"].append(self._write(df, state, version + 1, only_new))
        if len(state["folders"]) > MAX_FOLDERS:
            state["folders"] = self._compact(state, version + 1)
        self._publish(
            version + 1, state if batch_id is None else {**state, "batch": batch_id}
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, using ``combine`` to reduce incoming and existing rows to one row per key."""
        state = self.describe()
        if not state["folders"]:
            self.upsert(df, batch_id)
            return
        with cached(df):
            existing_df = null_safe_semi_join(self.read_near(df), df, state["keys"])
            self.upsert(combine(df.unionByName(existing_df)), batch_id)

    def _current(self, state: dict, predicate: Column | None = None) -> DataFrame:
        df = self._scan(state, state["folders"][:1], predicate)
        if len(state["folders"]) > 1:
            updates_df = self._scan(
                state, _get_change_folders(state["folders"][1:]), predicate
            )
            df = null_safe_anti_join(df, updates_df, state["keys"]).unionByName(
                self._changes(state, predicate)
            )
        return df.filter(~F.col(DELETED_COLUMN)).drop(
            DELETED_COLUMN, VERSION_COLUMN, BUCKET_COLUMN
        )

    def _changes(self, state: dict, predicate: Column | None = None) -> DataFrame:
        """Return the latest row per key across the delta directories."""
        deltas = state["folders"][1:]
        changes_df = self._scan(state, deltas, predicate)
        needs_dedup = len(deltas) > 1 and _get_change_folders(deltas)
        return (
            get_top_row_per_key(changes_df, state["keys"], [VERSION_COLUMN])
            if needs_dedup
            else changes_df
        )

    def _compact(self, state: dict, version: int) -> list[dict]:
        """Compact the delta directories. The base is rewritten only once the deltas reach half its size."""
        base, *deltas = state["folders"]
        if 2 * sum(folder["bytes"] for folder in deltas) < base["bytes"]:
            return [
                base,
                self._write(
                    self._changes(state),
                    state,
                    version,
                    only_new=not _get_change_folders(deltas),
                ),
            ]
        return [self._write(self._current(state), state, version)]

    def _scan(
        self, state: dict, folders: list[dict], predicate: Column | None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add(DELETED_COLUMN, "boolean")
            .add(VERSION_COLUMN, "long")
        )
        schema = schema.add(BUCKET_COLUMN, "integer")
        df = self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder['name']}" for folder in folders]
        )
        df = df if predicate is None else df.filter(predicate)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
        return df if folders else df.limit(0)

    def _write(
        self, df: DataFrame, state: dict, version: int, only_new: bool = False
    ) -> dict:
        name = f"rows-{version}-{uuid.uuid4().hex}"
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromJson(state["schema"])
        ]
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        versioned_df = df.select(
            *columns,
            is_deleted.alias(DELETED_COLUMN),
            F.lit(version).cast("long").alias(VERSION_COLUMN),
        )
        clustered_df = (
            versioned_df.withColumn(BUCKET_COLUMN, _bucket_expr(state))
            .hint("rebalance", BUCKET_COLUMN)
            .sortWithinPartitions(BUCKET_COLUMN)
        )
        clustered_df.write.parquet(f"{self.path}/{name}")
        return {
            "name": name,
            "bytes": Location(self.spark, f"{self.path}/{name}").size_bytes(),
            "only_new": only_new,
        }

    def _state_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version}.json")

    def _publish(self, version: int, state: dict | None) -> None:
        self._state_file(version).publish_text(json.dumps(state))

    def _latest(self) -> tuple[int, dict | None]:
        """Return the latest version and state. Versions are contiguous from 1, so exponential search avoids a listing."""
        version, stride = 0, 1
        while stride:
            if self._state_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version, (
            json.loads(self._state_file(version).read_text()) if version else None
        )

    def _existing(self) -> tuple[int, dict]:
        version, state = self._latest()
        if state is None:
            raise TableNotFound(f"There is no table at {self.path}")
        return version, state


def _get_change_folders(folders: list[dict]) -> list[dict]:
    """Return the directories that may update or delete previously written rows."""
    return [folder for folder in folders if not folder.get("only_new")]


def _bucket_expr(state: dict) -> Column:
    schema = StructType.fromJson(state["schema"])
    return F.pmod(
        F.hash(*[F.col(key).cast(schema[key].dataType) for key in state["keys"]]),
        N_BUCKETS,
    )


def _create_initial_state(
    schema: StructType, keys: Sequence[str], properties: Mapping | None
) -> dict:
    return {
        "id": uuid.uuid4().hex,
        "keys": list(keys),
        "schema": schema.toNullable().jsonValue(),
        "properties": dict(properties or {}),
        "buckets": N_BUCKETS,
        "folders": [],
        "batch": -1,
    }
