"""Column expressions for plain text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let

UNSIGNED_NUMBER = r"\d+(?:\.\d+)?"
NUMBER = rf"-?{UNSIGNED_NUMBER}"


def file_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, which is sufficient for comparing against ASCII labels."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_number(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 as a double if ``pattern`` matches the entire text; otherwise return null."""
    return F.regexp_extract(text, rf"(?s)\A{pattern}\z", 1).try_cast("double")


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def unigrams_and_bigrams(text: Column | str) -> Column:
    """Return the distinct word unigrams and bigrams in the text."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens,
            lambda token, index: F.concat_ws(" ", token, F.get(tokens, index + 1)),
        )
        return F.array_union(tokens, bigrams)

    return let(words(text), add_bigrams)


def windows(text: Column, size: int, overlap: int) -> Column:
    """Split text into overlapping windows of up to ``size`` code points, stopping once a window reaches the end.

    Uses a single regex pass, because taking substrings would rescan a long text for every window.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and less than size")
    pattern = rf"(?s)(?=(\A.{{1,{size}}}+|.{{{overlap + 1},{size}}}+)).{{1,{size - overlap}}}+"
    return F.regexp_extract_all(text, F.lit(pattern), 1)
