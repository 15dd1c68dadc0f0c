"""Search the library and the reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.top_matches import ColumnPair, SearchSpec
from fleetfolio.operators.documents.extraction import with_extracted_fields
from fleetfolio.operators.search import answers
from fleetfolio.operators.search.approximate import (
    CellIndex,
    find_approximate_neighbours,
    build_tuned_index,
)
from fleetfolio.operators.search.embedding import with_embedding
from fleetfolio.operators.search.similarity import find_nearest_neighbours
from fleetfolio.operators.text_classifier import route_questions
from fleetfolio.queries.inputs import read_landed_reports, read_library_chunks
from fleetfolio.session import checkpoint_dataframe
from fleetfolio.sources.tables import read_table
from fleetfolio.sources.warehouse import Warehouse

ROUTING_TRAINING_CUTOFF = datetime(2026, 2, 7, tzinfo=UTC)
HIT_COLUMNS = ("question_id", "rank", "chunk_id", "score")


def similarity_search(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest library chunks for each question."""
    spec = SearchSpec(
        "question_id", ("chunk_id",), k, carried=("file_path", "chunk_to_retrieve")
    )
    return find_nearest_neighbours(
        *_embed_questions_and_chunks(spark, data_dir), spec
    ).select(*HIT_COLUMNS, *spec.carried)


def filtered_similarity_search(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find the exact ``k`` nearest chunks for each question, filtered by the question's folder."""
    spec = SearchSpec(
        "question_id",
        ("chunk_id",),
        k,
        carried=("file_path",),
        prefix=ColumnPair("folder", "file_path"),
    )
    return find_nearest_neighbours(
        *_embed_questions_and_chunks(spark, data_dir), spec
    ).select(*HIT_COLUMNS, *spec.carried)


def approximate_similarity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    k: int = 5,
    recall: float = 0.92,
) -> DataFrame:
    """Find the approximate nearest chunks for each question by probing only the closest cells of a stored index.

    The first call for an ``output`` builds and tunes the index. Later calls read only the index and the questions.
    """
    warehouse = Warehouse.at(spark, output)
    spec = SearchSpec("question_id", ("chunk_id",), k)
    index_name = f"chunk_cells_top_{k}_recall_{round(100 * recall)}"
    if not CellIndex.exists(warehouse, index_name):
        build_tuned_index(
            *_embed_questions_and_chunks(spark, data_dir), spec, recall
        ).store(warehouse, index_name)
    questions = with_embedding(
        read_table(spark, data_dir, "search_questions"), "question"
    )
    return (
        CellIndex.load(warehouse, index_name)
        .search(questions, spec)
        .select(*HIT_COLUMNS)
    )


def related_chunks(
    spark: SparkSession, data_dir: str, *, k: int = 3, recall: float = 0.92
) -> DataFrame:
    """Find each chunk's approximate nearest neighbours in other documents."""
    chunks = checkpoint_dataframe(
        with_embedding(read_library_chunks(spark, data_dir)).select(
            "chunk_id", "file_path", "embedding"
        )
    )
    spec = SearchSpec(
        "chunk_id", ("related_chunk_id",), k, other=ColumnPair("file_path", "file_path")
    )
    matches = find_approximate_neighbours(
        chunks, chunks.withColumnRenamed("chunk_id", "related_chunk_id"), spec, recall
    )
    return matches.select("chunk_id", "rank", "related_chunk_id", "score")


def dense_vector_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    dimension: int = 64,
    recall: float = 0.92,
    score_loss: float = 0.02,
) -> DataFrame:
    """Find each input vector's approximate nearest neighbours with the same label, excluding itself.

    The search is tuned to ``recall``, and to a mean score at most ``score_loss`` below that of an exact search.
    """
    is_valid = F.isnotnull("label") & (F.array_size("embedding") == dimension)
    vectors = read_table(spark, data_dir, "embeddings").filter(is_valid)
    candidates = vectors.withColumnRenamed("vec_id", "neighbor_id")
    spec = SearchSpec(
        "vec_id", ("neighbor_id",), k, other=ColumnPair("vec_id", "neighbor_id")
    )
    matches = find_approximate_neighbours(
        vectors, candidates, spec, recall, within=("label",), score_loss=score_loss
    )
    return matches.select("vec_id", "rank", "neighbor_id", "score")


def cited_passages(
    spark: SparkSession, data_dir: str, *, k: int = 3, min_score: float = 0.2
) -> DataFrame:
    """Retrieve the top ``k`` passages from the landed reports for each question, citing certificate and model."""
    reports = with_extracted_fields(read_landed_reports(spark, data_dir))
    return answers.retrieve_cited_passages(
        reports, read_table(spark, data_dir, "search_questions"), k, min_score
    )


def question_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_until: datetime = ROUTING_TRAINING_CUTOFF,
) -> DataFrame:
    """Route each question to either document search or the metric model."""
    return route_questions(
        read_table(spark, data_dir, "search_questions"), trained_until
    )


def _embed_questions_and_chunks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    questions = read_table(spark, data_dir, "search_questions")
    return with_embedding(questions, "question"), with_embedding(
        read_library_chunks(spark, data_dir)
    )
