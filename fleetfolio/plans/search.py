"""Search pipeline: build validated chunks and their vector index from library files."""

from pyspark.sql import DataFrame

from fleetfolio.functions.top_matches import ColumnPair, SearchSpec
from fleetfolio.operators.documents.parsing import Parser
from fleetfolio.operators.search.chunking import chunk_documents
from fleetfolio.operators.search.embedding import HASHING_EMBEDDER, Embedder
from fleetfolio.operators.search.vector_index import (
    INDEX_SUFFIX,
    VectorIndex,
    get_index,
    get_or_create_index,
)
from fleetfolio.sources.files import SOURCE_TO_LIBRARY_COLUMNS, FileSource
from fleetfolio.sources.warehouse import AppendResult, Warehouse
from fleetfolio.streaming.documents import (
    CHUNK_TABLE,
    append_chunks,
    append_parsed_library,
)
from fleetfolio.streaming.ingest import ingest_library
from fleetfolio.streaming.upserts import upsert_stream_to_index


def refresh_chunks(
    warehouse: Warehouse,
    library: FileSource,
    pattern: str = "*.pdf",
    parser: Parser | None = None,
) -> AppendResult:
    """Incrementally ingest, parse and chunk new library files, then stop.

    Each stage commits independently, so a rerun resumes from the stage that failed.
    """
    parsed = append_parsed_library(
        warehouse, ingest_library(warehouse, library, pattern), parser
    )
    chunks = chunk_documents(
        parsed.stream().withColumnsRenamed(SOURCE_TO_LIBRARY_COLUMNS),
        "file_modified_at",
        "file_size_bytes",
    )
    return append_chunks(warehouse, chunks.withColumnRenamed("file_path", "source_uri"))


def refresh_index(
    warehouse: Warehouse,
    library: FileSource,
    embedder: Embedder = HASHING_EMBEDDER,
    pattern: str = "*.pdf",
    parser: Parser | None = None,
) -> VectorIndex:
    """Run ``refresh_chunks``, then embed and upsert the new chunks, creating the index on the first run."""
    chunks = refresh_chunks(warehouse, library, pattern, parser).stream()
    index = get_or_create_index(warehouse, CHUNK_TABLE, chunks, embedder=embedder)
    # A chunk ID repeats only when a file is redelivered at the same path.
    upsert_stream_to_index(
        index, chunks, precedence=["file_modified_at"], expect_new=True
    )
    return index


def search_library(
    warehouse: Warehouse,
    questions: DataFrame,
    k: int = 5,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Return the ``k`` nearest chunks in each question's ``folder``. Reads only the index, which must exist."""
    index = get_index(warehouse, CHUNK_TABLE + INDEX_SUFFIX, embedder)
    output_cols = ("chunk_to_retrieve", "chunk_pages")
    folder_filter = ColumnPair("folder", "source_uri")
    search_spec = SearchSpec(
        "question_id",
        ("source_uri", "chunk_position"),
        k,
        output_cols,
        prefix=folder_filter,
    )
    return index.search(questions, "question", search_spec)
