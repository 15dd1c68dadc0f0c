"""Expression helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it.

    Spark skips subexpression elimination inside lambdas and branches, so an expensive value would be recomputed.
    """
    return F.transform(F.array(value), body)[0]


def lookup_by_name(names: Column, values: Column, name: str) -> Column:
    """Return the element of ``values`` at the first index of ``name`` in ``names``, or null if either is missing."""
    return F.get(values, (F.array_position(names, name) - 1).cast("int"))


def running_total(counts: Column) -> Column:
    """Compute inclusive prefix sums of an integer or boolean array in O(n log n) using power-of-two strides."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, index: x + F.zeroifnull(F.get(sums, index - stride))
        )

    return let(
        counts.cast("array<int>"),
        lambda values: F.aggregate(_binary_search_strides(values), values, add_shifted),
    )


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are less than ``limit``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) < limit, count + stride
        ).otherwise(count)

    return F.aggregate(_binary_search_strides(sorted_values), F.lit(0), advance)


def _binary_search_strides(values: Column) -> Column:
    """Return descending powers of two that sum to at least the array length."""
    max_exponent = F.log2(F.array_size(values) + 1).cast("int")
    return F.transform(
        F.sequence(max_exponent, F.lit(0)),
        lambda exp: F.call_function("shiftleft", F.lit(1), exp),
    )
