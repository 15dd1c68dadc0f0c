"""Find candidate pairs among lines that share boilerplate by prefix filtering on their other words (Xiao et al., 2008).

Every line sorts its words in the same global order, rarest first. Each word before the first one that two lines share
costs an edit, so similar lines must share a word within a short prefix. Boilerplate words sort late, and the more
lines contain them, the later they sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.llm.word_segments import (
    allowed_edits,
    length_band,
    partner_bands,
    with_groups,
)
from fleetfolio.operators.relational import broadcast_if_small, lookup_join
from fleetfolio.sources.scratch import ScratchSpace

# Each repeat of a word in a line is a separate, rarer token, up to this cap. The last token's weight covers any further repeats.
TOKENS_PER_WORD = 8
# Bitmask columns: each token in a line sets one bit in one of these longs.
MASK_COLUMNS = [f"mask_{i}" for i in range(8)]


def rarest_words(lines: DataFrame, least: float, scratch: ScratchSpace) -> DataFrame:
    """Return one row per ``node`` and prefix token (``bucket``): a token that could be its first shared with a similar line.

    ``n_rarer`` is the number of words in the line that sort before the token, and ``previous`` is the preceding token.
    """
    word_counts = (
        lines.select("node", "n_words", F.explode("words").alias("word"))
        .groupBy("node", "n_words", "word")
        .count()
    )
    tokens = word_counts.withColumn(
        "nth", F.expr(f"explode(sequence(1, least(count, {TOKENS_PER_WORD})))")
    )
    weight_expr = f"IF(nth < {TOKENS_PER_WORD}, 1, count - nth + 1) AS weight"
    tokens = scratch.store(
        tokens.selectExpr(
            "node", "n_words", f"word * {TOKENS_PER_WORD}L + nth AS bucket", weight_expr
        )
    )
    tokens_with_freq = lookup_join(
        tokens,
        tokens.groupBy("bucket").agg(F.count("*").alias("n_lines")),
        ["bucket"],
        "inner",
    )

    freq_window = Window.partitionBy("node").orderBy("n_lines", "bucket")
    cumulative_weight = F.sum("weight").over(
        freq_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = tokens_with_freq.withColumns(
        {
            "n_rarer": cumulative_weight - F.col("weight"),
            "previous": F.lag("bucket").over(freq_window),
        }
    )
    prefix_tokens = ranked.filter(
        (F.col("n_rarer") <= allowed_edits(F.col("n_words"), least))
        & (F.col("n_lines") > 1)
    )
    return scratch.store(
        prefix_tokens.drop("weight", "n_lines").join(_build_token_masks(tokens), "node")
    )


def rare_word_followers(prefix_tokens: DataFrame, least: float) -> DataFrame:
    """Pair each ``node`` with a candidate ``leader``: the line with the lowest ``n_rarer`` in its largest eligible bucket."""
    leader = F.min(F.struct("n_rarer", "node", "n_words", *MASK_COLUMNS)).alias(
        "leader"
    )
    buckets = (
        prefix_tokens.groupBy("bucket")
        .agg(F.count("*").alias("size"), leader)
        .filter("size > 2")
    )
    candidates = lookup_join(
        prefix_tokens.alias("follower"), buckets, ["bucket"], "inner"
    ).filter("node != leader.node")
    candidates = candidates.filter(
        _passes_overlap_filter("follower", "leader", least)
        | _passes_overlap_filter("leader", "follower", least)
    )
    return candidates.groupBy("node").agg(
        F.max_by("leader.node", "size").alias("leader")
    )


def rare_word_pairs(
    prefix_tokens: DataFrame, groups: DataFrame, least: float, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate pairs of nodes that are not already in the same ``component`` in ``groups``.

    The largest group in a bucket is never self-joined, so a large cluster of near duplicates takes linear time.
    """
    members = with_groups(prefix_tokens, groups)
    group_sizes = members.groupBy("bucket", "group").count()
    buckets = group_sizes.groupBy("bucket").agg(
        F.max_by("group", "count").alias("largest"), F.count("*").alias("n_groups")
    )
    multi_group_buckets = scratch.store(buckets.filter("n_groups > 1").drop("n_groups"))
    members = scratch.store(
        lookup_join(
            members, broadcast_if_small(multi_group_buckets), ["bucket"], "inner"
        )
    )

    longer = members.withColumn(
        "band", F.explode(partner_bands(F.col("n_words"), least))
    )
    longer = longer.withColumn("in_largest", F.expr("group = largest")).alias("longer")
    probe_flags = F.expr(
        "explode(IF(group = largest, array(false), array(false, true)))"
    )
    shorter = members.withColumn("band", length_band(F.col("n_words"))).withColumn(
        "in_largest", probe_flags
    )
    pairs = lookup_join(
        shorter.alias("shorter"), longer, ["bucket", "band", "in_largest"], "inner"
    )

    # Lines that also share the previous token were already paired in that token's bucket.
    is_new_pair = F.expr(
        "longer.group != shorter.group AND coalesce(longer.previous != shorter.previous, true)"
    )
    pairs = pairs.filter(
        is_new_pair & _passes_overlap_filter("longer", "shorter", least)
    )
    return scratch.store(
        pairs.selectExpr("longer.node AS longer", "shorter.node AS shorter")
    )


def _build_token_masks(tokens: DataFrame) -> DataFrame:
    token_bits = tokens.withColumn(
        "bit", F.pmod(F.hash("bucket"), 64 * len(MASK_COLUMNS))
    )
    mask_exprs = [
        f"bit_or(IF(bit div 64 = {i}, shiftleft(1L, bit), 0)) AS {name}"
        for i, name in enumerate(MASK_COLUMNS)
    ]
    return token_bits.groupBy("node").agg(*map(F.expr, mask_exprs))


def _passes_overlap_filter(longer: str, shorter: str, least: float) -> Column:
    """Check that neither of two lines joined on their first shared token is missing too many of the other's words."""

    def min_unmatched_words(left: str, right: str) -> Column:
        unmatched_bits = " + ".join(
            f"bit_count({left}.{mask} & ~{right}.{mask})" for mask in MASK_COLUMNS
        )
        return F.expr(f"greatest({left}.n_rarer, {unmatched_bits})")

    max_edits = allowed_edits(F.col(f"{longer}.n_words"), least)
    length_diff = F.expr(f"{longer}.n_words - {shorter}.n_words")
    within_edit_limit = (min_unmatched_words(longer, shorter) <= max_edits) & (
        min_unmatched_words(shorter, longer) <= max_edits - length_diff
    )
    return length_diff.between(0, max_edits) & within_edit_limit
