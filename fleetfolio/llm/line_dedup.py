"""Remove exact and near-duplicate lines across a corpus, using built-in functions only.

Lines are first normalised and exact duplicates reduced to their first occurrence. Similar lines always share a word
segment, so segments serve as blocking keys. Lines that share many are first compared with the leaders of their SimHash
blocks and segments, which finds large near-duplicate clusters cheaply. All candidate pairs still in different clusters
are compared next. When a passage is common to many lines, a pair must also share one of its lines' rarest words. Only
edit similarity determines whether lines match. The first occurrence in each connected component is kept.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let
from fleetfolio.llm.rare_words import rare_word_followers, rare_word_pairs, rarest_words
from fleetfolio.llm.rows import pack_rows, unpack_rows
from fleetfolio.llm.simhash import block_keys, with_simhash
from fleetfolio.llm.word_segments import (
    allowed_edits,
    segment_lines,
    shared_segments,
    word_ids,
)
from fleetfolio.operators.components import connected_components
from fleetfolio.operators.relational import (
    broadcast_if_small,
    with_column_evaluated_once,
    prefilter_by_key_hash,
    lookup_join,
)
from fleetfolio.sources.scratch import ScratchSpace, materialize

WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"
# Latin-1 letters and digits. Listing them explicitly lets the regex use a lookup table instead of Unicode categories.
COMMON_CHARACTERS = "".join(filter(str.isalnum, map(chr, range(256))))
MAX_DOC_ID = 2**63 - 1
# Columns that locate a line, in the sort order that determines its first occurrence.
POSITION_COLUMNS = ("doc_order", "text_hash", "line_no")


@dataclass(frozen=True)
class SimilarityRule:
    """Match criteria for the line columns ``one`` and ``other``, each a struct of ``n_words`` and a ``words`` array."""

    least: float
    blocks: int

    def __post_init__(self):
        if not 0 < self.least <= 1 or self.blocks < 2 or self.blocks % 2:
            raise ValueError(
                "min_similarity must be above 0 and at most 1, and blocks a positive even number"
            )

    @property
    def n_longs(self) -> int:
        return self.blocks // 2

    def within_edits(self) -> Column:
        one = F.col("one.words")
        other = F.col("other.words")
        max_edits = allowed_edits(
            F.greatest("one.n_words", "other.n_words"), self.least
        )
        # The length difference and the count of words missing from the other line are cheap lower bounds on the edits.
        within_bounds = (F.expr("abs(one.n_words - other.n_words)") <= max_edits) & (
            F.size(F.array_except(one, other)) <= max_edits
        )
        return within_bounds & within_edits(one, other, max_edits)


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, n_blocks: int = 6
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their count as ``n_lines_removed``.

    Lines are split on ``\\n`` and compared as lower-cased alphanumeric tokens. Edit similarity is
    ``1 - word edit distance / word count of the longer line``. Every pair with at least ``min_similarity``
    matches. ``n_blocks`` is the number of 28-bit SimHash blocks and must be even; it affects which pairs
    are compared first, but never the result.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text, and the first is kept.
    Lines with no letters or digits are always kept, a null text stays null, and a text with every line removed
    becomes empty. There is no limit on line length. Rows with the same id and text get the same result.
    """
    rows = _with_retained_lines(docs, SimilarityRule(min_similarity, n_blocks))
    return unpack_rows(
        rows, text=_rebuild_text(), n_lines_removed=_count_removed_lines()
    )


def drop_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, n_blocks: int = 6
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, but preserve the schema and drop documents that lose all their words."""
    rows = _with_retained_lines(docs, SimilarityRule(min_similarity, n_blocks))
    has_words = F.coalesce(
        F.col("row.text").rlike(f"[{WORD_CHARACTERS}]"), F.lit(False)
    )
    return unpack_rows(
        rows.filter(F.isnotnull("kept") | ~has_words), text=_rebuild_text()
    )


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Normalise each ``line`` to single-spaced, lower-cased alphanumeric tokens, dropping lines that have none."""
    # Matching phrases, with a fast path for common letters, costs less than half as much as matching single words.
    phrases = F.regexp_extract_all(
        F.lower("line"), F.lit(f"(?:[{WORD_CHARACTERS}][{COMMON_CHARACTERS} ]*)++"), 0
    )
    non_empty = with_column_evaluated_once(
        lines, "line", F.array_join(phrases, " ")
    ).filter("line != ''")
    single_spaced = F.when(
        F.col("line").contains("  "), F.regexp_replace("line", "  +", " ")
    ).otherwise(F.col("line"))
    return non_empty.withColumn("line", F.rtrim(single_spaced))


def within_edits(one: Column, other: Column, limit: Column) -> Column:
    """Check whether the Levenshtein distance between two word arrays is at most ``limit``."""

    def elementwise_equal(pair: Column) -> Column:
        return F.zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b))

    def strip_prefix_and_reverse(pair: Column) -> Column:
        first_mismatch = F.array_position(elementwise_equal(pair), False)
        return let(
            F.greatest(first_mismatch, F.lit(1)).cast("int"),
            lambda start: F.transform(
                pair, lambda words: F.reverse(F.slice(words, start, F.size(words)))
            ),
        )

    def is_within_limit(pair: Column) -> Column:
        # Hamming distance is an upper bound on edit distance and takes linear time to compute.
        hamming_within_limit = (
            F.size(F.array_remove(elementwise_equal(pair), True)) <= limit
        )
        return hamming_within_limit | (
            F.call_function(
                "levenshtein",
                _encode_words_as_chars(pair[0]),
                _encode_words_as_chars(pair[1]),
                limit,
            )
            >= 0
        )

    # Strip the common prefix and suffix, which need no edits but would dominate the quadratic cost.
    return let(
        let(
            let(F.array(one, other), strip_prefix_and_reverse), strip_prefix_and_reverse
        ),
        is_within_limit,
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Hash each word to one of about a million characters, so that string edits correspond to word edits."""
    code_points = F.transform(
        words,
        lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), 2**20) + 2**16), 8, "0"),
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def _with_retained_lines(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each ``row`` with its ``lines`` and their first-occurrence (``kept``) and retained (``staying``) indices."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    rows = pack_rows(docs, doc_order=doc_order, text_hash=F.xxhash64("text"))
    texts = rows.select("doc_order", "text_hash", "row.text")
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        lines = scratch.store(segment_lines(_distinct_lines(texts), rule.least))
        duplicates = _duplicate_positions(
            lines, _cluster_similar_lines(lines.drop("place"), rule, scratch), scratch
        )
        first_occurrences = materialize(_first_occurrences(lines, duplicates), "lines")
    # Use a shuffle hash join built on the short line number lists to avoid sorting the texts.
    rows = rows.join(
        first_occurrences.hint("shuffle_hash"), ["doc_order", "text_hash"], "left"
    )
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    line_numbers = F.sequence(F.lit(0), F.array_size("lines") - 1)
    removal_candidates = F.array_except(line_numbers, F.coalesce("kept", F.array()))
    removed = F.filter(
        removal_candidates,
        lambda line_no: F.col("lines")[line_no].rlike(f"[{WORD_CHARACTERS}]"),
    )
    return rows.withColumn("staying", F.array_except(line_numbers, removed))


def _first_occurrences(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each text's line numbers that are in ``lines`` but not in ``duplicates``, as ``kept``."""
    # Bitmasks are far cheaper to aggregate than lists. XOR cancels out any line present in both tables.
    positions = lines.select("place.*").union(duplicates.select("place.*"))
    masks = positions.groupBy(
        "doc_order", "text_hash", F.expr("line_no - line_no % 64 AS first")
    ).agg(F.expr("bit_xor(shiftleft(1L, line_no % 64)) AS mask"))
    set_bits = F.filter(
        F.sequence(F.lit(0), F.length(F.bin("mask")) - 1),
        lambda bit: F.getbit("mask", bit) == 1,
    )
    decoded = masks.filter("mask != 0").withColumn(
        "numbers", F.transform(set_bits, lambda bit: F.col("first") + bit)
    )
    return decoded.groupBy("doc_order", "text_hash").agg(
        F.flatten(F.collect_list("numbers")).alias("kept")
    )


def _numbered_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_order",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.select(F.struct(*POSITION_COLUMNS).alias("place"), "line")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised line's id (``node``), first position (``place``) and ``words``."""
    lines = normalise_lines(_numbered_lines(texts))
    digest_cols = [
        F.xxhash64(F.lit(salt), "line").alias(f"digest_{salt}") for salt in range(2)
    ]
    by_digest = lines.select(*digest_cols, "place", "line").groupBy(
        "digest_0", "digest_1"
    )
    by_digest = by_digest.agg(
        F.min("place").alias("place"), F.first("line").alias("words")
    )
    return by_digest.select(
        F.monotonically_increasing_id().alias("node"), "place", "words"
    )


def _cluster_similar_lines(
    lines: DataFrame, rule: SimilarityRule, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with its cluster's minimum node as ``component``."""
    matches = shared_segments(lines, rule.least, scratch)

    def filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
        return prefilter_by_key_hash(df, nodes, "node").join(
            broadcast_if_small(nodes), "node", "left_semi"
        )

    def get_lines(nodes: DataFrame) -> DataFrame:
        return scratch.store(
            filter_by_nodes(lines, nodes).select(
                "node", "n_words", word_ids(F.col("words")).alias("words")
            )
        )

    def verify_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        line_pairs = pairs.toDF("one_node", "other_node")
        for side in ("one", "other"):
            lookup = candidates.select(
                F.col("node").alias(f"{side}_node"),
                F.struct("n_words", "words").alias(side),
            )
            line_pairs = lookup_join(line_pairs, lookup, [f"{side}_node"], "inner")
        return scratch.store(
            line_pairs.filter(rule.within_edits()).select("one_node", "other_node")
        )

    candidate_nodes = scratch.store(matches.likely_copies())
    candidate_lines = get_lines(candidate_nodes)
    blocks = scratch.store(_simhash_buckets(candidate_lines, rule.n_longs))
    segments = scratch.store(
        filter_by_nodes(matches.segments.select("node", "bucket"), candidate_nodes)
    )
    leader_edges = verify_pairs(
        scratch.store(
            _assign_leaders(blocks).union(_assign_leaders(segments)).distinct()
        ),
        candidate_lines,
    )

    segment_candidates = matches.offers(scratch)
    hot_bucket_lines = get_lines(
        scratch.store(segment_candidates.crowded_lines(scratch))
    )
    rare_words = rarest_words(hot_bucket_lines, rule.least, scratch)
    components = connected_components(
        leader_edges.union(
            verify_pairs(rare_word_followers(rare_words, rule.least), hot_bucket_lines)
        )
    )

    component_lookup = broadcast_if_small(components)
    pairs = segment_candidates.pairs_across(component_lookup).union(
        rare_word_pairs(rare_words, component_lookup, rule.least, scratch)
    )
    pairs = scratch.store(pairs.distinct())
    pair_nodes = scratch.store(
        pairs.select(F.explode(F.array(*pairs.columns)).alias("node")).distinct()
    )
    return connected_components(
        components.union(verify_pairs(pairs, get_lines(pair_nodes)))
    )


def _simhash_buckets(lines: DataFrame, n_longs: int) -> DataFrame:
    """Return one row per ``node`` and SimHash block, with the block key as ``bucket``."""
    fingerprints = with_simhash(lines.select("node", "words"), "words", n_longs)
    return fingerprints.select(
        "node", F.explode(block_keys(F.col("fingerprint"), n_longs)).alias("bucket")
    )


def _assign_leaders(postings: DataFrame) -> DataFrame:
    """Assign each ``node`` the ``leader`` (minimum node) of its largest ``bucket``, excluding buckets it leads."""
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    members = lookup_join(
        postings.select("node", "bucket"),
        buckets.filter("size > 1"),
        ["bucket"],
        "inner",
    )
    return (
        members.filter("node != leader")
        .groupBy("node")
        .agg(F.max_by("leader", "size").alias("leader"))
    )


def _duplicate_positions(
    lines: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the position (``place``) of each line that is not the first occurrence in its component."""
    members = scratch.store(
        components.union(components.select("component", "component").distinct())
    )
    positions = scratch.store(
        lines.join(broadcast_if_small(members), "node").select("component", "place")
    )
    first_positions = positions.groupBy("component").agg(
        F.min("place").alias("first_place")
    )
    return (
        lookup_join(positions, first_positions, ["component"], "inner")
        .filter("place != first_place")
        .select("place")
    )


def _rebuild_text() -> Column:
    rebuilt = F.array_join(
        F.transform("staying", lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return F.when(_count_removed_lines() > 0, rebuilt).otherwise(F.col("row.text"))


def _count_removed_lines() -> Column:
    return F.zeroifnull(F.array_size("lines") - F.array_size("staying"))
