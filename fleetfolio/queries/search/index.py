"""Embed chunks, and build and maintain their vector index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.functions.vectors import is_finite_nonzero
from fleetfolio.operators.search.chunking import CHUNK_PRECEDENCE, get_valid_chunks
from fleetfolio.operators.search.clustering import fit_clusters
from fleetfolio.operators.search.embedding import (
    HASHING_EMBEDDER,
    Embedder,
    with_embedding,
)
from fleetfolio.operators.search.learned_embedding import fit_term_model
from fleetfolio.operators.search.vector_index import (
    INDEX_SUFFIX,
    get_or_create_index,
    build_sync_report,
)
from fleetfolio.plans.search import refresh_index, search_library
from fleetfolio.queries.inputs import read_library_chunks, get_packed_files
from fleetfolio.queries.search.chunks import LAST_SYNC
from fleetfolio.session import checkpoint_dataframe
from fleetfolio.sources.tables import read_table, stream_table
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.documents import CHUNK_TABLE
from fleetfolio.streaming.upserts import upsert_stream_to_index


def search_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Ingest new library files into the vector index, and return the index."""
    index = refresh_index(
        Warehouse.at(spark, output),
        get_packed_files(data_dir, "library_files"),
        embedder,
    )
    return index.read().select("source_uri", "chunk_position", "chunk_id", "embedding")


def stored_index_search(
    spark: SparkSession, data_dir: str, *, output: str | None = None, k: int = 5
) -> DataFrame:
    """Refresh the stored index with any new library files, and answer all questions using only the index."""
    warehouse = Warehouse.at(spark, output)
    refresh_index(warehouse, get_packed_files(data_dir, "library_files"))
    return search_library(warehouse, read_table(spark, data_dir, "search_questions"), k)


def embed_chunks(
    spark: SparkSession, data_dir: str, *, embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    """Embed every distinct version of each chunk's text."""
    chunks = get_valid_chunks(read_table(spark, data_dir, "prepared_documents"))
    return with_embedding(
        chunks.select("chunk_id", "chunk_to_embed").distinct(), embedder=embedder
    )


def index_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Return the vector index, building it from the current chunks if it does not exist."""
    index = get_or_create_index(
        Warehouse.at(spark, output),
        CHUNK_TABLE,
        read_library_chunks(spark, data_dir),
        embedder=embedder,
    )
    return index.read().select(
        "chunk_id", "file_path", "chunk_position", "chunk_to_embed", "embedding"
    )


def index_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    built_at: datetime = LAST_SYNC,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Sync the index with the current chunks, and report the action taken for each chunk.

    A missing index is first built from the chunks that were current at ``built_at``.
    """
    baseline_chunks = read_library_chunks(spark, data_dir, before=built_at)
    current_chunks = read_library_chunks(spark, data_dir)
    index = get_or_create_index(
        Warehouse.at(spark, output), CHUNK_TABLE, baseline_chunks, embedder=embedder
    )
    actions = index.sync(current_chunks)
    return build_sync_report(index.read(), actions).select(
        "chunk_id", "action", "file_modified_at", "chunk_to_retrieve", "embedding"
    )


def index_stream_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Upsert new chunks from the stream into the index, and return the index."""
    chunks = get_valid_chunks(stream_table(spark, data_dir, "prepared_documents"))
    index = get_or_create_index(
        Warehouse.at(spark, output), CHUNK_TABLE, chunks, embedder=embedder
    )
    upsert_stream_to_index(index, chunks, CHUNK_PRECEDENCE)
    return index.read().select(
        "chunk_id", "file_path", "file_modified_at", "chunk_to_embed", "embedding"
    )


def index_clusters(
    spark: SparkSession, data_dir: str, *, output: str | None = None, k: int = 16
) -> DataFrame:
    """Cluster the indexed chunks by similarity, and store the centroids alongside the index."""
    warehouse = Warehouse.at(spark, output)
    index = get_or_create_index(
        warehouse, CHUNK_TABLE, read_library_chunks(spark, data_dir)
    )
    vectors = (
        index.read()
        .select("chunk_id", "embedding")
        .filter(is_finite_nonzero("embedding"))
    )
    clusters = fit_clusters(vectors, k)
    warehouse.replace(f"{CHUNK_TABLE}{INDEX_SUFFIX}_centres", clusters.table(spark))
    return clusters.assign(vectors)


def learned_chunk_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dimension: int = 64,
) -> DataFrame:
    """Fit an embedding model on the library text, store it, and use it to embed every chunk."""
    chunks = checkpoint_dataframe(
        read_library_chunks(spark, data_dir).select("chunk_id", "chunk_to_embed")
    )
    model = fit_term_model(chunks, dimension=dimension)
    Warehouse.at(spark, output).replace("term_model", model.table(spark))
    return with_embedding(chunks, embedder=model.embedder()).select(
        "chunk_id", "embedding"
    )
