"""Predefined queries over a directory containing the ``documents``, ``pages`` and ``benchmark`` tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.llm.credentials import CREDENTIAL_KINDS, scan_credentials
from fleetfolio.llm.decontamination import measure_contamination
from fleetfolio.llm.jaccard_join import jaccard_components
from fleetfolio.llm.language_id import train_language_model, with_language
from fleetfolio.llm.line_dedup import dedup_lines
from fleetfolio.llm.main_text import with_main_text
from fleetfolio.llm.mixing import cyclic_weights, plan_mix
from fleetfolio.llm.positional_index import PositionalIndex
from fleetfolio.sources.scratch import ScratchSpace, materialize
from fleetfolio.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
N_FOLDS = 5

# Independent reference implementations in DuckDB SQL.
NEAR_DUPLICATE_GROUPS_SQL = (
    Path(__file__).with_name("near_duplicate_groups.sql").read_text()
)
BENCHMARK_OVERLAP_SQL = Path(__file__).with_name("benchmark_overlap.sql").read_text()


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the strong findings, plus the spans of all findings.

    A strong finding needs no link to another finding. Its span is the full match, so an assignment's span starts at the name.
    """

    def build_span(finding: Column) -> Column:
        start = F.when(finding["strong"], finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = F.array_position(
            F.lit([kind.name for kind in CREDENTIAL_KINDS]), finding["kind"]
        )
        return F.struct(
            start,
            rank,
            F.concat_ws(":", finding["kind"], start, finding["end"]).alias("shown"),
        )

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, build_span))["shown"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_credentials(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is marked ``held_out`` and excluded from training."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and a summary of the matching items."""
    with ScratchSpace(spark, "postings") as scratch:
        index = PositionalIndex.build(
            read_corpus_table(spark, data_dir), scratch.new_path()
        )
        report = materialize(
            measure_contamination(
                index, read_corpus_table(spark, data_dir, "benchmark")
            ),
            "contamination",
        )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix, using at most three epochs."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
