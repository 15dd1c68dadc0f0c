"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.positional_index import QUERY_BLOCK_BYTES, PositionalIndex
from fleetfolio.llm.rows import document_key, pack_rows, unpack_rows
from fleetfolio.operators.relational import lookup_join
from fleetfolio.sources.scratch import ScratchSpace


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for each indexed row.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``n_hit`` counts the words covered by any match from
    ``PositionalIndex.search``, and ``item_ids`` lists the distinct matching items, sorted as strings. Null text
    has no words. Every corpus row appears in the output, even if its id is null or duplicated. Items with a
    null id count towards ``n_hit`` but are not listed.
    """
    matches = index.search(benchmark, window, slop, block_bytes)
    match_stats = matches.groupBy("key").agg(
        _count_covered_positions(
            F.sort_array(F.collect_set(F.struct("start", "end")))
        ).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return lookup_join(index.documents(), match_stats, ["key"]).select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match a benchmark item. Each row is checked independently; null and empty texts are kept."""
    with ScratchSpace(docs.sparkSession, "postings") as scratch:
        matches = PositionalIndex.build(docs, scratch.new_path()).search(
            benchmark, window, slop
        )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, key=document_key()),
            matches.select("key"),
            ["key"],
            "left_anti",
        )
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        count = acc["count"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(count.alias("count"), end.alias("end"))

    return F.aggregate(spans, F.expr("struct(0L AS count, 0L AS end)"), merge_span)[
        "count"
    ]
