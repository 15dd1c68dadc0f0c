"""Batch question answering for the equipment assistant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.models import TextModel
from fleetfolio.operators.assistant.fleet_questions import (
    answer_metric_questions,
    answer_hybrid_questions,
)
from fleetfolio.operators.assistant.report_questions import (
    explain_conditional_certifications,
    extract_answers,
)
from fleetfolio.operators.fleet.measures import EQUIPMENT_METRICS
from fleetfolio.operators.relational import union_all
from fleetfolio.operators.search.answers import (
    retrieve_cited_passages,
    generate_answers,
)
from fleetfolio.queries.inputs import (
    read_archived_reports,
    build_fleet_views,
    read_landed_certificates,
)
from fleetfolio.sources.tables import read_table

QUESTION_TABLES = ("search_questions", "assistant_questions")


def answer_questions(
    spark: SparkSession, data_dir: str, *, model: TextModel | None = None
) -> DataFrame:
    """Answer each search question with exact report values and citations, or note that no answer was found."""
    reports = read_landed_certificates(spark, data_dir)
    questions = read_table(spark, data_dir, "search_questions")
    if model:
        return generate_answers(
            retrieve_cited_passages(reports, questions), questions, model
        )
    return extract_answers(reports, questions)


def answer_report_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each assistant question from the reports, citing certificate, model, page and section."""
    return extract_answers(
        read_landed_certificates(spark, data_dir),
        read_table(spark, data_dir, "assistant_questions"),
    )


def explain_conditional_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevant reports, failed tests and deadlines for questions about why certificates are conditional."""
    questions = read_table(spark, data_dir, "assistant_questions")
    return explain_conditional_certifications(
        read_landed_certificates(spark, data_dir), questions
    )


def answer_data_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the values for each question that asks for a measure in the metric model."""
    question_dfs = [
        read_table(spark, data_dir, table).withColumn("source", F.lit(table))
        for table in QUESTION_TABLES
    ]
    answers = answer_metric_questions(
        union_all(question_dfs), EQUIPMENT_METRICS, build_fleet_views(spark, data_dir)
    )
    return answers.select(
        "source", "question_id", "measure", "dimension", "dimension_value", "value"
    )


def answer_mixed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets and findings per certificate for questions about both installed assets and their reports."""
    questions = read_table(spark, data_dir, "assistant_questions")
    return answer_hybrid_questions(
        questions,
        build_fleet_views(spark, data_dir),
        read_archived_reports(spark, data_dir),
    )
