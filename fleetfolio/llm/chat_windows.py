"""Format conversations as training windows within a token budget, using built-in functions only.

Prefix sums of per-turn token counts determine where a window ends and how much history the next one repeats.
Conversations are split into sections by turn number, so even a very long one is never collected into a single
row. Each section gets the system turn and its history from earlier sections.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import count_below, let, running_total
from fleetfolio.llm.chat_template import escape_markers, render_turns, text_spans
from fleetfolio.llm.rows import whole_text
from fleetfolio.operators.relational import with_column_evaluated_once

# Template overhead: three markers plus the role.
TOKENS_PER_TURN = 4


def rough_tokens(text: Column) -> Column:
    """Estimate the token count: one per alphanumeric run and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: ``tokens`` in total, including up to ``history_turns`` and ``history_tokens`` of history."""

    tokens: int = 1024
    history_tokens: int = 384
    history_turns: int = 2
    count_tokens: Callable[[Column], Column] = rough_tokens


def chat_windows(
    turns: DataFrame, budget: WindowBudget = WindowBudget(), section_turns: int = 512
) -> DataFrame:
    """Build one row per window from rows of ``conv_id``, ``turn`` (a sequence number), ``role`` and ``text``.

    Returns ``conv_id``, ``first_turn`` (the number of turns covered by earlier windows), the formatted ``text``,
    ``n_tokens``, ``n_repeated`` (the number of leading turns repeated from earlier windows) and ``loss_spans``.
    The spans cover the text of non-repeated assistant turns, so each is a training target exactly once.

    A conversation's leading system turn is prepended to each of its windows. Turns are never truncated: one that
    does not fit alongside the system turn gets its own window, flagged ``over_budget``. A window also ends where
    the turn numbers cross a multiple of ``section_turns``.

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are preserved.
    """
    sections = _with_context(_split_into_sections(turns, budget, section_turns), budget)
    prefix_sums = F.array_prepend(running_total(F.col("body.tokens")), 0)
    sections = with_column_evaluated_once(
        with_column_evaluated_once(sections, "sums", prefix_sums),
        "openings",
        _window_starts(budget),
    )
    windows = sections.select(
        "section.conv_id", F.inline(F.transform("openings", _build_window))
    )

    window_turns = F.col("shown")
    loss_spans = F.filter(
        text_spans(window_turns),
        lambda _, i: (i >= F.col("n_repeated"))
        & (window_turns[i]["role"] == "assistant"),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        render_turns(window_turns).alias("text"),
        F.aggregate(
            "shown.tokens", F.lit(0), lambda total, tokens: total + tokens
        ).alias("n_tokens"),
        "n_repeated",
        loss_spans.alias("loss_spans"),
    ).withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def _split_into_sections(
    turns: DataFrame, budget: WindowBudget, section_turns: int
) -> DataFrame:
    """Group by ``section`` (``conv_id`` and ``number``) into sorted arrays of escaped ``turns`` with token counts."""
    sort_key = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn")
    escaped_turns = turns.select(
        "conv_id",
        sort_key,
        *[escape_markers(whole_text(name)).alias(name) for name in ("role", "text")],
    )
    section = F.struct("conv_id", F.expr(f"turn div {section_turns}").alias("number"))
    n_tokens = (
        (budget.count_tokens(F.col("text")) + TOKENS_PER_TURN)
        .cast("int")
        .alias("tokens")
    )
    keyed_turns = escaped_turns.select(
        section.alias("section"),
        F.struct("turn", "role", "text", n_tokens).alias("turn"),
    )
    return keyed_turns.groupBy("section").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _with_context(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add the conversation's ``system`` turn (an array, possibly empty) and each section's other turns as ``body``.

    The body starts with ``n_lead`` turns from the previous section. ``offset`` counts all turns in earlier sections.
    """
    n_system = F.expr("int(turns[0].role = 'system')")
    section_system = F.slice("turns", 1, n_system)
    section_body = F.slice("turns", n_system + 1, F.size("turns"))
    tail = F.reverse(F.slice(F.reverse(section_body), 1, budget.history_turns))
    # Only a conversation's section metadata is shuffled to a single task; the turns are fetched by a join.
    window_spec = Window.partitionBy("section.conv_id").orderBy("section.number")
    section_metadata = sections.select(
        "section", F.size("turns").alias("n_turns")
    ).select(
        "section",
        (F.sum("n_turns").over(window_spec) - F.col("n_turns")).alias("offset"),
        F.first("section").over(window_spec).alias("opening"),
        F.lag("section").over(window_spec).alias("previous"),
    )
    context = (
        section_metadata.filter("offset > 0")
        .join(
            sections.select(
                F.col("section").alias("opening"), section_system.alias("system")
            ),
            "opening",
        )
        .join(
            sections.select(F.col("section").alias("previous"), tail.alias("lead")),
            "previous",
        )
    )
    return sections.join(context, "section", "left").select(
        "section",
        F.zeroifnull("offset").alias("offset"),
        F.coalesce("system", section_system).alias("system"),
        F.coalesce(F.concat("lead", "turns"), section_body).alias("body"),
        F.zeroifnull(F.array_size("lead")).alias("n_lead"),
    )


def _window_starts(budget: WindowBudget) -> Column:
    """Use the prefix ``sums`` to find the ``body`` indices of each window's ``history`` start and ``first`` new turn."""
    prefix_sums = F.col("sums")
    n_lead = F.col("n_lead")
    available_tokens = budget.tokens - F.zeroifnull(F.get("system.tokens", 0))

    def start_window(index: Column) -> Column:
        earliest_token = F.greatest(
            prefix_sums[index] - budget.history_tokens,
            F.get(prefix_sums, index + 1) - available_tokens,
        )
        history_start = F.least(
            F.greatest(
                count_below(prefix_sums, earliest_token), index - budget.history_turns
            ),
            index,
        )
        return F.array(F.struct(history_start, index)).cast(
            "array<struct<history: int, first: int>>"
        )

    def assign_turn(windows: Column, index: Column) -> Column:
        fits = (
            prefix_sums[index + 1] - prefix_sums[F.element_at(windows, -1)["history"]]
            <= available_tokens
        )
        return F.when(fits, windows).otherwise(F.concat(windows, start_window(index)))

    remaining_indices = F.filter(
        F.transform("body", lambda _, i: i), lambda i: i > n_lead
    )
    return F.aggregate(remaining_indices, start_window(n_lead), assign_turn)


def _build_window(opening: Column, number: Column) -> Column:
    """Build a struct of a window's ``first_turn``, ``n_repeated`` and turns (``shown``)."""
    history_start = opening["history"]
    first_new = opening["first"]
    n_system = F.size("system")
    end = F.coalesce(F.get("openings", number + 1)["first"], F.size("body"))
    body_offset = (
        F.when(F.col("offset") > 0, F.col("offset") - F.col("n_lead"))
        .when(number > 0, n_system)
        .otherwise(0)
    )
    return let(
        body_offset + first_new,
        lambda first_turn: F.struct(
            first_turn.alias("first_turn"),
            F.when(first_turn > 0, n_system + first_new - history_start)
            .otherwise(0)
            .alias("n_repeated"),
            F.concat(
                "system", F.slice("body", history_start + 1, end - history_start)
            ).alias("shown"),
        ),
    )
