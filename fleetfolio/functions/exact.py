"""SQL for sums and means that round exactly, halves away from zero.

Money and hours arrive as doubles with at most two decimals. Adding doubles would make totals depend
on the order of the rows, so they are added as whole hundredths, which also stays in generated code.
These helpers return SQL text because metric models store their measures as text.
"""


def to_hundredths(amount: str) -> str:
    """An amount with at most two decimals as a whole number of hundredths."""
    return f"CAST(RINT({amount} * 100) AS BIGINT)"


def from_hundredths(count: str, places: int) -> str:
    """A whole number of hundredths as a double with ``places`` decimals."""
    return f"({count}) / 100" if places == 2 else ratio(count, "100", places)


def ratio(numerator: str, denominator: str, places: int) -> str:
    """The quotient of two whole numbers to ``places`` decimals; null if the denominator is 0.

    It is worked out in whole numbers, because dividing decimals and then rounding would round twice.
    Only the remainder is scaled up, so a large numerator cannot overflow.
    """
    scale = 10**places
    top = f"({numerator})"
    bottom = f"({denominator})"
    half = f"IF({top} < 0, -{bottom}, {bottom})"
    fraction = f"({top} % {bottom} * {2 * scale} + {half}) DIV (2 * {bottom})"
    return (
        f"IF({bottom} = 0, NULL, ({top} DIV {bottom} * {scale} + {fraction}) / {scale})"
    )


def percentage(part: str, whole: str) -> str:
    """``part`` as a percentage of ``whole``, to one decimal."""
    return ratio(f"100 * {part}", whole, 1)


def exact_sum(amount: str, places: int) -> str:
    """The sum of an amount with at most two decimals; null without values."""
    return from_hundredths(f"SUM({to_hundredths(amount)})", places)


def mean(amount: str, places: int) -> str:
    """The mean of an amount with at most two decimals; null without values."""
    return ratio(f"SUM({to_hundredths(amount)})", f"100 * COUNT({amount})", places)


def high_precision_mean(reading: str, places: int) -> str:
    """The mean of a number taken from a document, exact for up to eight decimals; null without values.

    A reading of 1e10 or more cannot hold so many decimals, and a mean that has one is taken in doubles.
    """
    units = f"CAST(TRY_CAST(RINT(({reading}) * 1e8) AS BIGINT) AS DECIMAL(20, 0))"
    exact = ratio(f"SUM({units})", f"100000000BD * COUNT({units})", places)
    return f"IF(MAX(ABS({reading})) < 1e10, {exact}, ROUND(AVG({reading}), {places}))"
