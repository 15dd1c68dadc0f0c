"""Render and parse the chat template ``<turn>role<says>text</turn>``.

Markers inside a role or text are escaped with a backslash after the ``<``, as is anything that already looks like
an escaped marker. All other text is unchanged. Escaping is reversible and prevents text from injecting a turn.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let, running_total

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
MARKER_AFTER_BRACKET = r"\\*(?:turn|says|/turn)>"


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, f"<(?={MARKER_AFTER_BRACKET})", r"<\\")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?={MARKER_AFTER_BRACKET})", "<")


def render_turns(turns: Column) -> Column:
    """Render an array of turns as one string. Each ``role`` and ``text`` must already be escaped."""
    return F.array_join(F.transform(turns, _render_turn), "")


def text_spans(turns: Column) -> Column:
    """Return each turn's text span in ``render_turns(turns)``: ``start`` and exclusive ``end``, in code points."""

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(CLOSE)
        return F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))

    return F.zip_with(
        turns,
        running_total(F.transform(turns, lambda turn: F.length(_render_turn(turn)))),
        build_span,
    )


def parse_turns(text: Column | str) -> Column:
    """Parse rendered text into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(OPEN) + 1))
        return F.struct(
            unescape_markers(role).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, CLOSE), ""),
        lambda turn: let(F.split(turn, SAYS), parse_turn),
    )


def extract_span_texts(text: Column | str, spans: Column | str) -> Column:
    """Extract and unescape each span of the rendered text."""
    return F.transform(
        spans,
        lambda span: unescape_markers(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(SAYS), turn["text"], F.lit(CLOSE))
