"""Mix corpus sources to target weights with exact word budgets, using built-in functions only.

Each source's budget is a number of full epochs plus a remainder. Documents are ordered by hash, and the
remainder is filled from the start of that order using prefix sums of their sizes. The hash space is split into
ranges, so a source of any size is distributed across all tasks. Range-level prefix sums resolve every range
except the one containing the cutoff. Only its documents are sorted and summed; no other text is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.llm.rows import pack_rows, unpack_rows
from fleetfolio.operators.relational import with_column_evaluated_once, lookup_join
from fleetfolio.session import get_shuffle_partitions
from fleetfolio.sources.scratch import materialize

RANGES_PER_PARTITION = 8


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (``size``), ``source_size``, source ``target`` and words to sample (``taken``).

    The total budget is ``share`` of all words, allocated by ``weights``, a table of ``source`` and ``weight``.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Per
    source, ``taken`` sums to the rounded target. It depends on ids, texts and ``seed`` but not on partitioning.

    Words are split on ASCII whitespace, and a null text has none. A null source is treated as a regular source.
    Sources without a positive weight get no budget, and multiple weights for a source are summed. Each row is
    a separate document, even if its id is null or duplicated.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must be at least 0 and max_epochs at least 1")
    range_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    # Wrap the source in a struct to make the join key null-safe.
    rows = pack_rows(
        docs, origin=F.struct("source"), key=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    rows = rows.withColumn("range", F.shiftright("key", 64 - range_bits))
    size = word_count("row.text")

    ranges = materialize(
        rows.groupBy("origin", "range").agg(F.sum(size).alias("range_size")), "mix"
    )
    sources = ranges.groupBy("origin").agg(F.sum("range_size").alias("source_size"))
    cutoffs = materialize(
        _with_cutoffs(_with_targets(sources, weights, share, max_epochs), ranges),
        "cuts",
    )
    rows_with_cutoffs = lookup_join(rows, cutoffs, ["origin"], "inner")

    outside_cutoff = with_column_evaluated_once(
        rows_with_cutoffs.filter("range != cut.range"), "size", size
    )
    outside_cutoff = outside_cutoff.withColumn(
        "last_epoch", F.expr("IF(range < cut.range, size, 0)")
    )
    window = Window.partitionBy("origin", "range").orderBy("key", "row.doc_id", "size")
    remaining_budget = (
        F.col("remainder")
        - F.col("cut.offset")
        - _exclusive_running_sum("size", window)
    )
    at_cutoff = with_column_evaluated_once(
        rows_with_cutoffs.filter("range = cut.range"), "size", size
    )
    at_cutoff = at_cutoff.withColumn(
        "last_epoch", F.least("size", F.greatest(remaining_budget, F.lit(0)))
    )
    return unpack_rows(
        outside_cutoff.union(at_cutoff),
        "size",
        "source_size",
        "target",
        taken=F.expr("size * epochs + last_epoch"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` to one row per sampled document and zero-based ``epoch``.

    ``taken`` becomes the word count of that row. The text that exhausts a source's budget is truncated after
    the last word that fits. Documents with no sampled words are dropped.
    """
    size = F.col("row.size")
    taken = F.col("row.taken")
    epochs = F.sequence(F.lit(0), F.expr("(row.taken - 1) div row.size").cast("int"))
    rows = pack_rows(plan.filter("taken > 0")).withColumn("epoch", F.explode(epochs))
    n_words = F.least(size, taken - F.col("epoch") * size)
    truncated = F.array_join(
        F.slice(F.split("row.text", r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )
    return unpack_rows(
        rows,
        "epoch",
        taken=n_words,
        text=F.when(n_words < size, truncated).otherwise(F.col("row.text")),
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "sources"
    )
    ranges = (
        sources.groupBy("range")
        .count()
        .withColumn("offset", _exclusive_running_sum("count", Window.orderBy("range")))
    )
    rank = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(ranges, "range").select("source", weight.alias("weight"))


def word_count(text: Column | str) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def _with_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: each source's weight times a common scale factor, limited to the source's cap.

    Uses water-filling: each iteration redistributes the excess from capped sources, until no new source is capped.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sources.join(source_weights, "origin", "left").fillna(0, ["weight"]), "sources"
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_epochs
    scale = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= weight * scale
        aggs = [
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.zeroifnull, aggs)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "origin",
                size,
                F.least(cap.cast("double"), weight * scale).alias("target"),
            )
        scale = (share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_cutoffs(sources: DataFrame, ranges: DataFrame) -> DataFrame:
    """Split each target into full ``epochs`` and a ``remainder``, and add the remainder's last range as ``cut``."""
    budget = "bigint(round(target))"
    size = "greatest(source_size, 1)"
    sources = sources.selectExpr(
        "*", f"{budget} div {size} AS epochs", f"{budget} % {size} AS remainder"
    )
    offsets = ranges.withColumn(
        "offset",
        _exclusive_running_sum(
            "range_size", Window.partitionBy("origin").orderBy("range")
        ),
    )
    included_ranges = offsets.join(sources, "origin").filter("offset <= remainder")
    return included_ranges.groupBy(*sources.columns).agg(
        F.max(F.struct("range", "offset")).alias("cut")
    )


def _exclusive_running_sum(col_name: str, window: Window) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)
