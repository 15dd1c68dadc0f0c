"""Build a training mix from a raw corpus. Each stage runs on the full output of the previous stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.llm.decontamination import drop_contaminated
from fleetfolio.llm.jaccard_join import drop_near_duplicates
from fleetfolio.llm.language_id import filter_by_language, train_language_model
from fleetfolio.llm.line_dedup import drop_repeated_lines
from fleetfolio.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from fleetfolio.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from fleetfolio.sources.scratch import ScratchSpace, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or no confident match."""
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop a document only if this removes all its words."""
    return _with_char_count(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles). Blank texts are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark word 10-gram, or an entire shorter item. Blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources using the input word count as the budget: one row per sampled non-blank document and ``epoch``."""
    return _with_char_count(
        apply_mix_plan(plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-mix")


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
