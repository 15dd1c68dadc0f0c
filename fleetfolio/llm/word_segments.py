"""Find every pair of lines that could be within some word edits, by the pigeonhole principle (Li et al., 2011).

A line that allows ``k`` edits offers ``k + 1`` segments. An edit spoils one at most, so any similar line that is
no longer has one of them among its windows of consecutive words, at nearly the same place.

Pairs that share a common phrase by chance grow with the square of the corpus. Three rules hold them back, and none
loses a similar pair. A line with segments to spare leaves out those of the shortest words, which are the commonest.
It offers the other half of its spare ones, so that more must be found. And lines meet only if their sketches are close.
A segment that many lines share all the same makes no pairs at all: those lines are left to ``rare_words``.
"""

import math
from dataclasses import dataclass
from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let
from fleetfolio.operators.relational import (
    BROADCAST_ROWS,
    with_column_evaluated_once,
    lookup_join,
    union_all,
)
from fleetfolio.sources.scratch import ScratchSpace

# Narrower segments lose no pair, and this many words are rare enough.
MAX_SEGMENT_WIDTH = 8
# Windows are joined by their band, followed by the front of their hash. A collision only lets a needless one through.
KEY_BITS = 39
ALL_BUCKETS = range(32 << KEY_BITS)
# The code of a word is so many bits of its length, followed by its hash.
CODE_BYTES = 4
LENGTH_BITS = 4
HASH_BITS = 8 * CODE_BYTES - LENGTH_BITS
MAX_WORD_LENGTH = 2**LENGTH_BITS - 1
# A line that allows more edits has no sketch, as most others would be close to it.
SKETCHED_EDITS = 23
# The windows take several times the space of their text, so those of a large corpus are shuffled a share at a time.
MAX_PASSES = 4
WORDS_PER_PASS = 2**21
# A segment that more lines offer is crowded, so no window is paired with more lines than this.
CROWD = 8
# A segment is common if it occurs so often in one of every so many lines. That changes the work, never the result.
SAMPLE_STEP = 16
# Where more lines offer a crowded segment, a window is tried against each of their lengths instead of each sketch.
SKETCHED_OFFERS = 2**10


@dataclass(frozen=True)
class SegmentMatches:
    """The ``segments`` that a line within reach has as a window, and those ``windows``.

    Each has a row per ``bucket`` of equal words and line: the line's ``node``, ``n_words`` and ``sketch``, and the
    ``count`` of those words in it, with their ``first`` and ``last`` start.
    """

    segments: DataFrame
    windows: DataFrame
    least: float

    def likely_copies(self) -> DataFrame:
        """Each ``node`` of which about a third of the segments or more recur."""
        counted = self.segments.groupBy("node", "n_words").agg(
            F.sum("count").alias("count")
        )
        return counted.filter(
            3 * F.col("count") > allowed_edits(F.col("n_words"), self.least)
        ).select("node")

    def offers(self, scratch: ScratchSpace) -> "Offers":
        """Keep the lines of which enough segments recur, and tell their crowded segments from the others."""
        sizes = self.segments.groupBy("bucket").agg(
            (F.count("*") > CROWD).alias("crowded")
        )
        segments = lookup_join(
            self.segments, sizes.filter("crowded"), ["bucket"]
        ).fillna({"crowded": False})
        line = Window.partitionBy("node")
        needed = _n_required_matches(F.col("n_words"), self.least)
        in_crowds = F.sum(F.expr("IF(crowded, count, 0)")).over(line)
        counted = segments.withColumns(
            {
                "needed": needed,
                "in_crowds": in_crowds,
                "found": F.sum("count").over(line),
            }
        )
        return Offers(
            scratch.store(counted.filter("found >= needed").drop("found")),
            self.windows,
            self.least,
        )


@dataclass(frozen=True)
class Offers:
    """``Matches`` whose segments say if they are ``crowded``, and how many their line has ``in_crowds`` and ``needed``.

    Two similar lines are among the ``pairs_across``, or else both among the ``crowded_lines``.
    """

    segments: DataFrame
    windows: DataFrame
    least: float

    def crowded_lines(self, scratch: ScratchSpace) -> DataFrame:
        """Each ``node`` that may be similar to a line with which it shares only crowded segments.

        Ever more phrases are crowded as a corpus grows, until most lines have a few. So a shorter line must have
        enough of those that one longer line within reach offers, and in windows that need not overlap.
        """
        offered = self.segments.filter("crowded AND in_crowds >= needed")
        buckets = offered.groupBy("bucket").agg(F.count("*").alias("n_offers"))
        windows = scratch.store(lookup_join(self.windows, buckets, ["bucket"], "inner"))
        longer = scratch.store(_rarest_segments(offered, windows))
        undecided = _with_line_totals(
            windows.join(longer.select("node").distinct(), "node", "left_anti")
        )

        # Each bit that only the shorter line sets stands for a window that the longer one does not offer.
        enough = F.expr("n_windows - bit_count(shorter.mask & ~longer.mask) >= needed")
        apart = F.col("span") >= (F.col("needed") - 1) * _segment_width(
            F.col("longer.n_words"), self.least
        )
        fits = (enough & apart) | F.expr("(startless & longer.mask) != 0")
        sides = undecided.alias("shorter"), _merge_segments(longer).alias("longer")
        shorter = lookup_join(
            *sides,
            ["bucket"],
            "left_semi",
            fits & _within_edit_budget(self.least, "first", "last"),
        )
        return longer.select("node").union(shorter.select("node")).distinct()

    def pairs_across(self, groups: DataFrame) -> DataFrame:
        """The pairs of nodes that may be similar, share a segment that is not crowded, and differ in ``groups``."""
        longer = with_groups(self.segments.filter("NOT crowded"), groups).alias(
            "longer"
        )
        pairs = lookup_join(
            with_groups(self.windows, groups).alias("shorter"),
            longer,
            ["bucket"],
            "inner",
        )
        pairs = pairs.filter(
            F.expr("longer.group != shorter.group")
            & _within_edit_budget(self.least, "first", "last")
        )
        ends = [F.col(f"{end}.node").alias(end) for end in ("longer", "shorter")]
        pairs = pairs.groupBy(*ends, "needed", "in_crowds").agg(
            F.sum("longer.count").alias("found")
        )
        return pairs.filter("found + in_crowds >= needed").select("longer", "shorter")


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each ``node``: its ``component`` in ``groups``, or else itself."""
    return (
        rows.join(groups, "node", "left")
        .withColumn("group", F.nvl("component", "node"))
        .drop("component")
    )


def length_band(n_words: Column) -> Column:
    """Lines whose lengths have as many binary digits are in one band."""
    return F.length(F.bin(n_words))


def partner_bands(n_words: Column, least: float) -> Column:
    """The bands in which a similar line that is no longer could lie."""
    return F.sequence(
        length_band(n_words - allowed_edits(n_words, least)), length_band(n_words)
    )


def allowed_edits(n_words: Column, least: float) -> Column:
    """How many edits leave two lines the ``least`` similarity, if the longer has ``n_words``."""
    return (n_words * (1 - least) + 1e-9).cast("int")


def segment_lines(lines: DataFrame, least: float) -> DataFrame:
    """Replace the space-separated ``words`` by their codes, and add ``n_words`` and what ``shared_segments`` needs.

    That is the ``starts`` of a line's segments, the ``widths`` of its windows, and a ``sketch`` in which each word
    flips one bit. The codes of a line are one binary value, which is stored and read far faster than an array.
    """

    def code(word: Column) -> Column:
        length = F.least(F.octet_length(word), F.lit(MAX_WORD_LENGTH))
        return F.shiftleft(length, HASH_BITS).bitwiseOR(
            F.hash(word).bitwiseAND(2**HASH_BITS - 1)
        )

    def flipped(sketch: Column, word: Column) -> Column:
        return sketch.bitwiseXOR(F.call_function("shiftleft", F.expr("1L"), word))

    coded = with_column_evaluated_once(
        lines, "words", F.transform(F.split("words", " "), code)
    )
    is_sketched = allowed_edits(F.col("n_words"), least) <= SKETCHED_EDITS
    sketch = F.when(is_sketched, F.aggregate("words", F.expr("0L"), flipped))
    # No word is empty, so no code begins with a zero that ``hex`` would leave out.
    words = F.unhex(
        F.concat_ws(
            "",
            F.transform(
                "words", lambda word: F.hex(word.bitwiseAND(256**CODE_BYTES - 1))
            ),
        )
    )
    added = {
        "starts": _segment_starts(least),
        "widths": _window_widths(least),
        "sketch": sketch,
    }
    return (
        coded.withColumn("n_words", F.size("words"))
        .withColumns(added)
        .withColumn("words", words)
    )


def word_ids(words: Column) -> Column:
    """The ``segmented`` words as an array of integers. Hashing four bytes never gives two codes the same one."""
    places = F.sequence(F.lit(1), F.length(words), F.lit(CODE_BYTES))
    # Reading a binary column copies all of it, which a lambda would do for each word.
    return let(
        words,
        lambda codes: F.transform(
            places, lambda place: F.hash(F.substring(codes, place, CODE_BYTES))
        ),
    )


def shared_segments(
    lines: DataFrame, least: float, scratch: ScratchSpace
) -> SegmentMatches:
    """Match the segments and windows of stored ``segmented`` lines. Semi-joins do so without listing any pairs.

    A row without a match would be tried against its whole bucket, so those of very common segments all stay untried.
    """
    meet = F.expr(
        "longer.bucket = shorter.bucket AND longer.node != shorter.node"
    ) & _within_edit_budget(least)

    def per_line(runs: DataFrame, is_segment: bool) -> DataFrame:
        places = [
            F.count("*").alias("count"),
            F.min("start").alias("first"),
            F.max("start").alias("last"),
        ]
        return runs.groupBy("bucket", "node", "n_words", "sketch").agg(
            *places, F.lit(is_segment).alias("is_segment")
        )

    def sides(wanted: range, how: str) -> list[DataFrame]:
        both = (
            _explode_segments(lines, least, wanted),
            _explode_windows(lines, wanted),
        )
        return [side.join(common, F.expr("bucket = common"), how) for side in both]

    common = F.broadcast(scratch.store(_hot_buckets(lines, least).toDF("common")))
    parts = []
    for number, wanted in enumerate(_plan_passes(lines)):
        segments, windows = sides(wanted, "left_anti")
        # Hashing the fewer rows spares sorting the others. Both joins read the same shuffle of the segments.
        windows = windows.alias("shorter").join(
            segments.alias("longer").hint("shuffle_hash"), meet, "left_semi"
        )
        # The windows found are used twice. Behind a shuffle of their own, they are searched for once.
        windows = windows.repartition("bucket", "node")
        segments = segments.alias("longer").join(
            windows.alias("shorter").hint("shuffle_hash"), meet, "left_semi"
        )
        found = [per_line(segments, True), per_line(windows, False)]
        if number == 0:
            segments, windows = sides(ALL_BUCKETS, "left_semi")
            found += [per_line(segments, True), per_line(windows, False)]
        parts.append(scratch.store(union_all(found)))
    runs = union_all(parts)
    return SegmentMatches(
        runs.filter("is_segment"), runs.filter("NOT is_segment"), least
    )


def _plan_passes(lines: DataFrame) -> list[range]:
    """Cut the buckets into ranges whose windows take about equal space. A line is used only where its band lies."""
    # A sketch does not compress, and so adds about half to a window.
    space = F.sum(F.expr("n_words * IF(sketch IS NULL, 2L, 3L)")).alias("space")
    bands = (
        lines.groupBy(length_band(F.col("n_words")))
        .agg(F.sum("n_words").alias("n_words"), space)
        .collect()
    )
    n_passes = min(
        math.ceil(sum(band.n_words for band in bands) / WORDS_PER_PASS), MAX_PASSES
    )
    total, before, cuts = sum(band.space for band in bands), 0, []
    for band, _, own in sorted(bands):
        shares = [
            (total * number // n_passes - before) / own for number in range(1, n_passes)
        ]
        cuts += [
            int((band + share) * 2**KEY_BITS) for share in shares if 0 <= share < 1
        ]
        before += own
    return list(starmap(range, pairwise([ALL_BUCKETS.start, *cuts, ALL_BUCKETS.stop])))


def _hot_buckets(lines: DataFrame, least: float) -> DataFrame:
    """A bounded number of the fullest buckets, as a sample of the lines shows them."""
    sample = _explode_segments(
        lines.filter(F.pmod(F.hash("node"), SAMPLE_STEP) == 0), least, ALL_BUCKETS
    )
    sizes = (
        sample.groupBy("bucket")
        .agg(F.count_distinct("node").alias("size"))
        .filter(F.col("size") >= SAMPLE_STEP)
    )
    return (
        sizes.orderBy(F.desc("size"), "bucket").limit(BROADCAST_ROWS).select("bucket")
    )


def _rarest_segments(offered: DataFrame, windows: DataFrame) -> DataFrame:
    """The segments that can be the rarest of the ``needed`` ones that a line shares with a partner in some band.

    The ``mask`` has the bits of such a segment and of all the line's commoner ones.
    """
    bands = windows.groupBy(
        "bucket", "n_offers", length_band(F.col("n_words")).alias("band")
    )
    counted = lookup_join(
        offered, bands.agg(F.count("*").alias("n_lines")), ["bucket"], "inner"
    )
    order = Window.partitionBy("node", "band").orderBy(F.desc("n_lines"), "bucket")
    ranked = counted.withColumns(
        {
            "so_far": F.sum("count").over(order),
            "mask": F.bit_or(_bucket_bit()).over(order),
        }
    )
    return ranked.filter("so_far >= needed")


def _merge_segments(segments: DataFrame) -> DataFrame:
    """One row for the ``segments`` of a bucket that agree in length and sketch. It reaches all that they do."""
    sketch = F.when(F.col("n_offers") <= SKETCHED_OFFERS, F.col("sketch")).alias(
        "sketch"
    )
    pools = segments.groupBy("bucket", "n_words", "needed", sketch)
    return pools.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.bit_or("mask").alias("mask"),
    )


def _with_line_totals(windows: DataFrame) -> DataFrame:
    """Add to each window its line's ``n_windows``, the ``span`` of their starts, and the ``mask`` of their bits.

    A window without a start stands for any number of them. The bits of those are also in ``startless``.
    """
    line = Window.partitionBy("node")
    totals = {
        "n_windows": F.sum("count").over(line),
        "span": F.max("last").over(line) - F.min("first").over(line),
        "mask": F.bit_or(_bucket_bit()).over(line),
        "startless": F.bit_or(
            F.when(F.isnull("first"), _bucket_bit()).otherwise(0)
        ).over(line),
    }
    return windows.withColumns(totals)


def _bucket_bit() -> Column:
    return F.expr("shiftleft(1L, hash(bucket))")


def _within_edit_budget(
    least: float, first: str = "start", last: str = "start"
) -> Column:
    """Whether the segment ``longer`` can be the window ``shorter`` after the edits that its line allows.

    Each starts somewhere from its column ``first`` to its column ``last``, or anywhere if those are null.
    """
    edits = allowed_edits(F.col("longer.n_words"), least)
    surplus = F.expr("longer.n_words - shorter.n_words")
    # Moving a segment by d words takes |d| edits before it and |surplus - d| after it.
    most = F.expr(f"longer.{last} - shorter.{first}")
    fewest = F.expr(f"longer.{first} - shorter.{last}")
    aligned = F.coalesce(
        (2 * most >= surplus - edits) & (2 * fewest <= surplus + edits), F.lit(True)
    )
    # Deleting a surplus word flips one bit of the sketch, and any other edit two at most.
    alike = (
        F.expr("coalesce(bit_count(longer.sketch ^ shorter.sketch), 0)")
        <= 2 * edits - surplus
    )
    return surplus.between(0, edits) & aligned & alike


def _long_line_segment_width(least: float) -> int:
    """The width of the segments of a long line."""
    return max(
        width
        for width in range(1, MAX_SEGMENT_WIDTH + 1)
        if width == 1 or width * (1 - least) < 1 - 1e-6
    )


def _segment_width(n_words: Column, least: float) -> Column:
    return F.least(
        (n_words / (allowed_edits(n_words, least) + 1)).cast("int"),
        F.lit(_long_line_segment_width(least)),
    )


def _n_available_segments(n_words: Column, least: float) -> Column:
    """Among how many segments a line can choose."""
    return (n_words / _segment_width(n_words, least)).cast("int")


def _n_required_matches(n_words: Column, least: float) -> Column:
    """How many more segments a line offers than its edits can spoil."""
    return F.shiftright(
        _n_available_segments(n_words, least) - allowed_edits(n_words, least) + 1, 1
    )


def _segment_starts(least: float) -> Column:
    n_words = F.col("n_words")
    edits = allowed_edits(n_words, least)
    width = _segment_width(n_words, least)

    def ranked(start: Column) -> Column:
        lengths = [
            F.shiftrightunsigned(F.get("words", start + offset), HASH_BITS)
            for offset in range(_long_line_segment_width(least))
        ]
        # With the start in its lower half, one number sorts far faster than a struct does.
        return F.shiftleft(
            F.zeroifnull(sum(lengths[1:], lengths[0])).cast("long"), 32
        ).bitwiseOR(start)

    pieces = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_words - width, width), ranked)
    )
    n_offered = edits + _n_required_matches(n_words, least)
    starts = F.transform(
        F.slice(pieces, -n_offered, n_offered),
        lambda piece: piece.bitwiseAND(2**32 - 1).cast("int"),
    )
    return F.when(edits > 0, starts)


def _window_widths(least: float) -> Column:
    """The widths of the segments of any line that this one could be the shorter partner of."""
    n_words = F.col("n_words")
    widest = _long_line_segment_width(least)
    # A partner can be over twice as long only at similarities where all segments are single words.
    lengths = F.sequence(n_words, (n_words / max(least, 0.5)).cast("int") + 1)
    partners = F.filter(
        lengths,
        lambda length: allowed_edits(length, least)
        >= F.greatest(length - n_words, F.lit(1)),
    )
    widths = F.array_distinct(
        F.transform(partners, lambda length: _segment_width(length, least))
    )
    is_long = n_words * (1 - widest * (1 - least)) > widest + 1
    return F.when(is_long, F.array(F.lit(widest))).otherwise(widths)


def _explode_segments(lines: DataFrame, least: float, wanted: range) -> DataFrame:
    """Each line's segments in the ``wanted`` buckets, once for each band in which a shorter partner could lie."""
    n_words = F.col("n_words")
    runs = lines.withColumn("band", F.explode(partner_bands(n_words, least))).filter(
        _band_in_range(wanted)
    )
    runs = with_column_evaluated_once(
        runs, "width", _segment_width(n_words, least)
    ).withColumn("start", F.explode("starts"))
    return _select_join_columns(runs, F.col("start"), wanted)


def _explode_windows(lines: DataFrame, wanted: range) -> DataFrame:
    """Each line's windows in the ``wanted`` buckets.

    Where one word is said over and over, one without a ``start`` stands for them all.
    """
    runs = with_column_evaluated_once(
        lines, "band", length_band(F.col("n_words"))
    ).filter(_band_in_range(wanted))
    runs = runs.withColumn("width", F.explode("widths"))
    runs = runs.withColumn("start", F.expr("explode(sequence(0, n_words - width))"))
    repeated = F.expr("width > 1 AND start > 0") & (
        _slice_word_codes("start - 1", "width") == _slice_word_codes("start", "width")
    )
    one_word = F.expr("width > 1") & (
        _slice_word_codes("start", "width - 1")
        == _slice_word_codes("start + 1", "width - 1")
    )
    return _select_join_columns(
        runs.filter(~repeated), F.when(~one_word, F.col("start")), wanted
    )


def _band_in_range(wanted: range) -> Column:
    return F.col("band").between(wanted[0] >> KEY_BITS, wanted[-1] >> KEY_BITS)


def _select_join_columns(runs: DataFrame, start: Column, wanted: range) -> DataFrame:
    """What the joins need to know of the runs in ``wanted`` buckets. Small numbers side by side compress better."""
    keyed = with_column_evaluated_once(
        runs,
        "key",
        F.shiftrightunsigned(
            F.xxhash64(_slice_word_codes("start", "width")), 64 - KEY_BITS
        ),
    )
    bucket = F.shiftleft(F.zeroifnull("band").cast("long"), KEY_BITS).bitwiseOR(
        F.col("key")
    )
    keyed = keyed.filter(bucket.between(wanted[0], wanted[-1]))
    return keyed.select(
        "sketch", "n_words", start.alias("start"), "node", bucket.alias("bucket")
    )


def _slice_word_codes(start: str, count: str) -> Column:
    return F.expr(
        f"substring(words, {CODE_BYTES} * ({start}) + 1, {CODE_BYTES} * ({count}))"
    )
