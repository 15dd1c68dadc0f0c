"""Retrieval-augmented generation: retrieve passages and have a language model answer using only those.

``documents`` must always include the document tree, its contents and the certificate fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.models import TextModel
from fleetfolio.functions.top_matches import SearchSpec
from fleetfolio.operators.documents.report_tables import CITATION_COLUMNS
from fleetfolio.operators.search.chunking import chunk_documents
from fleetfolio.operators.search.embedding import (
    HASHING_EMBEDDER,
    Embedder,
    with_embedding,
)
from fleetfolio.operators.search.similarity import find_nearest_neighbours

NO_ANSWER_MESSAGE = "No answer to this question was found in the reports."
INSTRUCTION = (
    "Use only the passages below. Repeat values as they are printed, name the certificate and model that "
    "each comes from, and say so if the passages do not settle the question."
)


def retrieve_cited_passages(
    documents: DataFrame,
    questions: DataFrame,
    k: int = 3,
    min_score: float = 0.2,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Return the top ``k`` chunks per question, cited by certification id and model number.

    The corpus is not shuffled.
    """
    chunks = chunk_documents(documents, *CITATION_COLUMNS).withColumnRenamed(
        "chunk_to_retrieve", "passage"
    )
    spec = SearchSpec(
        "question_id",
        ("file_path", "chunk_position"),
        k,
        ("passage", *CITATION_COLUMNS),
        min_score,
    )
    return find_nearest_neighbours(
        with_embedding(questions, "question", embedder),
        with_embedding(chunks, embedder=embedder),
        spec,
    )


def generate_answers(
    passages: DataFrame, questions: DataFrame, model: TextModel
) -> DataFrame:
    """Answer each question with a language model, using the output of ``retrieve_cited_passages`` as context.

    The model is not called for questions with no passages.
    """
    cited_passage = F.struct(
        "rank", F.format_string("[%s] %s", format_citation(), "passage").alias("text")
    )
    contexts = passages.groupBy("question_id").agg(
        F.sort_array(F.collect_list(cited_passage))["text"].alias("evidence")
    )
    prompt = F.concat(
        F.lit(f"{INSTRUCTION}\n\n"),
        F.array_join("evidence", "\n\n"),
        F.lit("\n\n"),
        "question",
    )
    has_evidence = F.isnotnull("evidence")
    answer = (
        F.when(has_evidence, model(prompt)).otherwise(NO_ANSWER_MESSAGE).alias("answer")
    )
    return questions.join(contexts, "question_id", "left").select(
        "question_id", has_evidence.alias("found"), answer, "evidence"
    )


def format_citation() -> Column:
    return F.concat_ws(
        ", ",
        F.coalesce("certification_id", "file_path"),
        F.concat(F.lit("model "), "model_number"),
    )
