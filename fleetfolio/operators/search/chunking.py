"""Build search chunks from parsed documents or from a chunking service's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import count_below, let, running_total
from fleetfolio.functions.json_text import parse_strict_json
from fleetfolio.functions.text import windows
from fleetfolio.operators.documents.contents import (
    ELEMENT_SEPARATOR,
    ELEMENTS,
    document_text,
    document_title,
)
from fleetfolio.operators.quality import filter_valid_rows
from fleetfolio.operators.relational import (
    with_column_evaluated_once,
    get_top_row_per_key,
)

# Data quality rules that a chunk must pass to be searchable.
CHUNK_RULES = {
    "chunk_id_not_null": "chunk_id IS NOT NULL",
    "chunk_to_embed_not_empty": "chunk_to_embed != ''",
}

# Ordering columns for deduplicating by chunk ID; the row with the highest values is kept.
CHUNK_PRECEDENCE = ("file_modified_at", "file_path", "entry_index")

# Columns compared for change detection.
CHUNK_CONTENT = (
    "chunk_position",
    "chunk_to_retrieve",
    "chunk_to_embed",
    "chunk_pages",
    "source_uri",
)

PREPARED_TYPE = """struct<document: struct<source_uri: string, contents: array<struct<
    chunk_id: string, chunk_position: string, chunk_to_retrieve: string, chunk_to_embed: string,
    pages: array<int>>>>>"""


def chunk_documents(
    parsed: DataFrame, *carried: str, size: int = 1000, overlap: int = 100
) -> DataFrame:
    """Split each successfully parsed document into overlapping text chunks, without a shuffle.

    The text to embed is prefixed with the document title to preserve context. Chunk IDs depend
    only on file path and position, so they are stable across reruns and edits.
    """
    documents = parsed.filter(F.isnull("parsed.error_status")).withColumn(
        "_title", document_title()
    )
    chunks = documents.select(
        "*",
        F.posexplode(_split_spans_with_pages(size, overlap)).alias(
            "chunk_position", "_chunk"
        ),
    )
    return chunks.select(
        "file_path",
        "chunk_position",
        F.sha2(F.concat_ws("#", "file_path", "chunk_position"), 256).alias("chunk_id"),
        F.col("_chunk.text").alias("chunk_to_retrieve"),
        F.concat_ws("\n", "_title", "_chunk.text").alias("chunk_to_embed"),
        F.col("_chunk.pages").alias("chunk_pages"),
        *carried,
    )


def explode_prepared_entries(prepared_df: DataFrame) -> DataFrame:
    """Explode a chunking service's output into one unvalidated row per entry, skipping unparseable documents.

    A non-integer position fails the job, because it means the service's output format has changed.
    """
    documents = with_column_evaluated_once(
        prepared_df,
        "document",
        parse_strict_json("prepared_doc", PREPARED_TYPE)["document"],
    )
    entries = documents.select("*", "document.source_uri").select(
        "*", F.posexplode("document.contents").alias("entry_index", "entry")
    )
    position = F.col("entry.chunk_position")
    position_error = F.raise_error(
        F.concat(F.lit("Chunk position is not an integer: "), position)
    )
    return entries.select(
        "entry.chunk_id",
        F.coalesce(
            position.try_cast("int"), F.when(position.isNotNull(), position_error)
        ).alias("chunk_position"),
        "entry.chunk_to_retrieve",
        "entry.chunk_to_embed",
        F.col("entry.pages").alias("chunk_pages"),
        "source_uri",
        "file_path",
        "file_modified_at",
        "file_size_bytes",
        "entry_index",
    )


def get_valid_chunks(prepared_df: DataFrame) -> DataFrame:
    """Return the chunks that pass ``CHUNK_RULES``, across all file versions and deliveries."""
    return filter_valid_rows(explode_prepared_entries(prepared_df), CHUNK_RULES)


def get_current_chunks(prepared_df: DataFrame) -> DataFrame:
    """Return valid chunks from each file's latest version, deduplicated by ID. Older versions are never parsed."""
    latest_df = get_top_row_per_key(prepared_df, ["file_path"], ["file_modified_at"])
    return get_top_row_per_key(
        get_valid_chunks(latest_df), ["chunk_id"], CHUNK_PRECEDENCE
    )


def _split_spans_with_pages(size: int, overlap: int) -> Column:
    """Split a document's text into spans, each with the page numbers of the elements it overlaps."""
    separator_length = len(ELEMENT_SEPARATOR)
    text_elements = F.expr(f"filter({ELEMENTS}, e -> e.content IS NOT NULL)")
    layout = F.struct(
        windows(document_text(), size, overlap).alias("stretches"),
        # For each element, the offset in the text at which the next one starts.
        running_total(
            F.transform(
                text_elements,
                lambda element: F.length(element["content"]) + separator_length,
            )
        ).alias("next_starts"),
        F.transform(
            text_elements,
            lambda element: F.when(element["content"] != "", element["page"]),
        ).alias("pages"),
    )

    def get_span_pages(document: Column, offset: Column) -> Column:
        first_index = count_below(
            document["next_starts"], offset + separator_length + 1
        )
        last_index = count_below(document["next_starts"], offset + size)
        pages = let(
            first_index,
            lambda start: F.slice(document["pages"], start + 1, last_index - start + 1),
        )
        return F.sort_array(F.array_distinct(F.array_compact(pages)))

    def build_spans(document: Column) -> Column:
        def with_pages(text: Column, position: Column) -> Column:
            return F.struct(
                text.alias("text"),
                get_span_pages(document, position * (size - overlap)).alias("pages"),
            )

        return F.transform(document["stretches"], with_pages)

    return let(layout, build_spans)
