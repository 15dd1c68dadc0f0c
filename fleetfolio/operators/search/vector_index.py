"""A vector index: a keyed table that mirrors a source table and adds the embedding of one text column."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.top_matches import SearchSpec
from fleetfolio.operators.relational import get_top_row_per_key, compute_change_feed
from fleetfolio.operators.search.embedding import (
    HASHING_EMBEDDER,
    Embedder,
    with_embedding,
)
from fleetfolio.operators.search.similarity import find_nearest_neighbours
from fleetfolio.session import cached
from fleetfolio.sources.keyed_table import DELETED_COLUMN, KeyedTable
from fleetfolio.sources.scratch import materialize
from fleetfolio.sources.warehouse import Warehouse

INDEX_SUFFIX = "_vs_index"


@dataclass(frozen=True)
class IndexSpec:
    """The source table, columns and embedding model used to build an index."""

    source: str
    key: str
    text_column: str
    model: str
    dimension: int


@dataclass(frozen=True)
class VectorIndex:
    table: KeyedTable
    spec: IndexSpec
    embedder: Embedder

    def read(self) -> DataFrame:
        """Return the source columns and ``embedding``, one row per key."""
        return self.table.read()

    def search(
        self, queries: DataFrame, text_column: str, search_spec: SearchSpec
    ) -> DataFrame:
        """Embed each query's ``text_column`` and return its exact nearest neighbours."""
        return find_nearest_neighbours(
            with_embedding(queries, text_column, self._own_embedder()),
            self.read(),
            search_spec,
        )

    def sync(self, source_df: DataFrame) -> DataFrame:
        """Sync the index with ``source_df``, a full snapshot with unique keys. Only changes are written.

        Returns the changed keys with the ``action`` taken: added, removed, reembedded or kept.
        """
        key = self.spec.key
        text_column = self.spec.text_column
        changes = materialize(
            compute_change_feed(
                self.read(), source_df, key, source_df.drop(key).columns
            ),
            "index-changes",
        )
        self._apply(changes)
        action = (
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "removed")
            .when(
                F.col("old")[text_column].eqNullSafe(F.col("new")[text_column]), "kept"
            )
            .otherwise("reembedded")
        )
        return changes.select(key, action.alias("action"))

    def upsert(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        batch_id: int | None = None,
        expect_new: bool = False,
    ) -> None:
        """Upsert rows, keeping each key's highest row by ``order_by``, whether existing or incoming. Never deletes.

        Set ``expect_new`` when incoming keys rarely exist in the index. The result is the same, but only the key
        column is scanned first, and texts and vectors are read only if a key matches.
        """
        key = self.spec.key
        incoming_df = get_top_row_per_key(df, [key], order_by).select(
            key, F.struct(*df.drop(key).columns).alias("new")
        )
        if not self.table.describe()["folders"]:
            self._insert(incoming_df, batch_id)
            return
        required_columns = dict.fromkeys(
            [*order_by, self.spec.text_column, "embedding"]
        )
        old_version, new_version = (
            F.struct(*[F.col(side)[name].alias(name) for name in order_by])
            for side in ("old", "new")
        )
        with cached(incoming_df):
            existing_df = self.table.read_near(incoming_df).select(
                key, F.struct(*required_columns).alias("old")
            )
            # An outer join cannot broadcast its preserved side, so first semi-join the index to the batch's keys.
            matched_df = existing_df.join(incoming_df.select(key), key, "left_semi")
            # A null key never matches in a join, but still overwrites an existing row with a null key.
            conflicting_keys = matched_df.select(key).union(
                incoming_df.select(key).filter(F.isnull(key))
            )
            if expect_new and conflicting_keys.count() == 0:
                self._insert(incoming_df, batch_id)
            else:
                self._apply(
                    incoming_df.join(matched_df, key, "left").filter(
                        F.isnull("old") | (new_version > old_version)
                    ),
                    batch_id,
                )

    def _own_embedder(self) -> Embedder:
        if (self.embedder.name, self.embedder.dimension) != (
            self.spec.model,
            self.spec.dimension,
        ):
            raise ValueError(
                f"The index holds vectors of {self.spec.model}, not of {self.embedder.name}"
            )
        return self.embedder

    def _insert(self, incoming_df: DataFrame, batch_id: int | None) -> None:
        """Insert ``new`` rows. Their keys must not already exist in the index."""
        self._apply(
            incoming_df.withColumn("old", F.lit(None).cast(self.read().schema)),
            batch_id,
            only_new=True,
        )

    def _apply(
        self, changes: DataFrame, batch_id: int | None = None, only_new: bool = False
    ) -> None:
        """Apply a change feed of ``old`` and ``new`` structs, embedding only new or changed texts."""
        old_text, new_text = (
            F.col(side)[self.spec.text_column] for side in ("old", "new")
        )
        text_unchanged = old_text.eqNullSafe(new_text)
        embedded_df = changes.withColumn(
            "fresh", self._own_embedder()(F.when(~text_unchanged, new_text))
        )
        embedding = (
            F.when(text_unchanged, F.col("old.embedding"))
            .otherwise(F.col("fresh"))
            .alias("embedding")
        )
        updates_df = embedded_df.select(
            self.spec.key, "new.*", embedding, F.isnull("new").alias(DELETED_COLUMN)
        )
        self.table.upsert(updates_df, batch_id, only_new)


def get_or_create_index(
    warehouse: Warehouse,
    source_table: str,
    source_df: DataFrame,
    name: str | None = None,
    key: str = "chunk_id",
    text_column: str = "chunk_to_embed",
    embedder: Embedder = HASHING_EMBEDDER,
) -> VectorIndex:
    """Return the index for ``source_table``, creating it if needed. An existing index is returned unchanged.

    A new index is populated from ``source_df``, which must have unique keys, or starts empty for a streaming source.
    """
    name = name or source_table + INDEX_SUFFIX
    table = KeyedTable(warehouse, name)
    if not table.exists():
        spec = asdict(
            IndexSpec(source_table, key, text_column, embedder.name, embedder.dimension)
        )
        embedded_df = with_embedding(source_df, text_column, embedder)
        if source_df.isStreaming:
            table.create_if_missing(embedded_df.schema, [key], spec)
        else:
            table.create(embedded_df, [key], spec)
    return get_index(warehouse, name, embedder)


def get_index(
    warehouse: Warehouse, name: str, embedder: Embedder = HASHING_EMBEDDER
) -> VectorIndex:
    """Return an existing index or raise ``TableNotFound``. Only ``read`` works with a mismatched embedder."""
    table = KeyedTable(warehouse, name)
    return VectorIndex(table, IndexSpec(**table.describe()["properties"]), embedder)


def drop_index(warehouse: Warehouse, name: str) -> None:
    """Drop the index if it exists."""
    KeyedTable(warehouse, name).drop()


def build_sync_report(
    synced_df: DataFrame, actions: DataFrame, key: str = "chunk_id"
) -> DataFrame:
    """Return the rows of a synced index plus the removed keys, each labelled with its sync ``action``."""
    current_df = synced_df.join(actions, key, "left").fillna({"action": "kept"})
    return current_df.unionByName(
        actions.filter("action = 'removed'"), allowMissingColumns=True
    )
