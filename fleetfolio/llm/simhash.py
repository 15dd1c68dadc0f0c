"""SimHash (Charikar, 2002) and its pigeonhole blocks (Manku et al., 2007), in built-in functions only.

One sum counts the votes for eight bits at once, in lanes of seven bits. A text with more words than such a
lane can count uses lanes two or four times as wide, and goes over its words in as many phases.
"""

from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANE_BITS = 7
# Each long of a fingerprint holds two blocks.
BITS = 8 * LANE_BITS
BLOCK_BITS = BITS // 2
# Updating an aggregate costs many times what a bit operation does, so several words vote in each row.
WORDS_PER_ROW = 2**4 - 1


def with_simhash(rows: DataFrame, words: str, n_longs: int) -> DataFrame:
    """Replace the array ``words`` by a ``fingerprint`` of ``n_longs`` longs. The other columns must identify a row.

    Each bit is the majority vote of the hashes of the different words. No shuffle is needed if ``rows`` are
    partitioned by some of their other columns. No words give zeros, and rows with null are left out.
    """
    keys = rows.drop(words).columns
    longs = range(n_longs)
    n_phases = f"CASE WHEN voters < {2**LANE_BITS} THEN 1 WHEN voters < {4**LANE_BITS} THEN 2 ELSE 4 END"
    lowest_bits = [
        sum(1 << start for start in range(0, BITS, phases * LANE_BITS))
        for phases in range(1, 5)
    ]
    ballots = (
        rows.withColumn(
            words, F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
        )
        .withColumn("voters", F.size(words))
        .withColumn(
            "shift",
            F.explode(
                F.expr(f"sequence(0, {n_phases} * {LANE_BITS} - 1, {LANE_BITS})")
            ),
        )
        .withColumn(
            "ones", F.zeroifnull(F.element_at(F.lit(lowest_bits), F.expr(n_phases)))
        )
        .withColumn(
            "first",
            F.explode(F.expr(f"sequence(0, greatest(voters - 1, 0), {WORDS_PER_ROW})")),
        )
    )
    ballots, digits = _count_bit_votes(ballots, words, longs)

    def votes(long: int, bit: int) -> Column:
        parts = [
            f"shiftleft(shiftright({digit}_{long}, {bit}) & ones, {place})"
            for place, digit in enumerate(digits)
        ]
        return F.expr(f"sum({' | '.join(parts)}) AS votes_{long}_{bit}")

    counted = ballots.groupBy(*keys, "voters", "shift", "ones").agg(
        *starmap(votes, product(longs, range(LANE_BITS)))
    )

    # Every lane gets a head start such that just a majority carries it into its top bit.
    counted = counted.withColumn("top", F.expr(f"{n_phases} * {LANE_BITS} - 1"))
    counted = counted.withColumn(
        "head_start", F.expr("(shiftleft(1L, top) - 1 - voters div 2) * ones")
    )

    def majority(long: int) -> Column:
        won = [
            f"shiftleft(shiftright(votes_{long}_{bit} + head_start, top) & ones, {bit})"
            for bit in range(LANE_BITS)
        ]
        return F.expr(f"bit_or(shiftleft({' | '.join(won)}, shift))")

    return counted.groupBy(*keys).agg(
        F.array(*map(majority, longs)).alias("fingerprint")
    )


def block_keys(fingerprint: Column, n_longs: int) -> Column:
    """One key per block. Fingerprints that differ in fewer bits than they have blocks share a key."""
    blocks = [
        block
        for long in range(n_longs)
        for block in (
            F.shiftright(fingerprint[long], BLOCK_BITS),
            fingerprint[long] % 2**BLOCK_BITS,
        )
    ]
    return F.array(
        *[block + (number << BLOCK_BITS) for number, block in enumerate(blocks)]
    )


def _count_bit_votes(
    rows: DataFrame, words: str, longs: range
) -> tuple[DataFrame, list[str]]:
    """Count the votes of a row's words, from ``first`` on, for all bits at once by a network of full adders.

    Returns the rows with the binary digits of the counts, moved down by ``shift``, and the digits' names.
    """
    addends = [f"seat_{seat}" for seat in range(WORDS_PER_ROW)]
    rows = rows.selectExpr(
        "*",
        *[
            f"get({words}, first + {seat}) AS {name}"
            for seat, name in enumerate(addends)
        ],
    )
    hashes = [
        f"IF({name} IS NULL, 0L, xxhash64({name} ^ {long})) AS {name}_{long}"
        for name in addends
        for long in longs
    ]
    rows, digits = rows.selectExpr("*", *hashes).drop(*addends), []
    while addends:
        carries = []
        while len(addends) > 1:
            three, results = addends[:3], []
            for long in longs:
                a, b, c = (f"{name}_{long}" for name in three)
                results += [
                    f"{a} ^ {b} ^ {c} AS sum_{a}",
                    f"({a} & {b}) | ({c} & ({a} ^ {b})) AS carry_{a}",
                ]
            rows = rows.selectExpr("*", *results)
            addends = [*addends[3:], f"sum_{three[0]}"]
            carries.append(f"carry_{three[0]}")
        digits, addends = digits + addends, carries
    moved = [f"{digit}_{long}" for digit in digits for long in longs]
    return (
        rows.withColumns(
            {name: F.expr(f"shiftright({name}, shift)") for name in moved}
        ),
        digits,
    )
