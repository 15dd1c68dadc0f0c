"""Extract entity mentions from questions and select the matching rows by joining on normalized names.

A *key* combines a column name and a normalized value, such as ``manufacturer:acmeco``. A question's ``named``
column holds one array of alternative keys per mention, most specific first. Its ``skeleton`` is the lowercased
text with each mention replaced by a column placeholder, as in ``how many <manufacturer> assets``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.text import words
from fleetfolio.operators.assistant.wording import ORDINARY_WORDS
from fleetfolio.operators.fleet.names import find_fuzzy_matches, normalize_name
from fleetfolio.operators.relational import (
    with_column_evaluated_once,
    prefilter_by_key_hash,
    lookup_join,
)
from fleetfolio.sources.scratch import materialize

MAX_TYPOS = 2
# Shorter phrases are within a few edits of too many names to fuzzy-match reliably.
MIN_FUZZY_MATCH_LENGTH = 6
# Wildcard key that matches every row.
MATCH_ALL = ""


def with_entity_mentions(
    questions: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    misspelt: str | None = None,
) -> DataFrame:
    """Return each distinct non-null ``question`` with its ``named`` and ``skeleton`` columns.

    Entities are the values of ``columns`` in ``rows``, with ``columns`` ordered most specific first. For nested
    mentions, only the longest is kept. If a question has no exact match in the column ``misspelt``, it falls
    back to the values with the smallest edit distance to one of its phrases.
    """
    entity_values = rows.select(
        F.posexplode(F.array(*columns)).alias("rank", "value")
    ).distinct()
    known_names = materialize(
        entity_values.select("rank", normalize_name("value").alias("form"))
        .filter("form != ''")
        .distinct(),
        "names",
    )
    max_length = known_names.agg(F.max(F.length("form"))).first()[0] or 0
    tokenized = (
        questions.select("question")
        .dropna()
        .distinct()
        .withColumn("words", words("question"))
    )

    phrases = _candidate_phrases(tokenized, max_length + MAX_TYPOS)
    mentions = materialize(
        lookup_join(phrases, known_names, ["form"], "inner").drop("first_word"),
        "mentions",
    )
    if misspelt:
        mentions = mentions.unionByName(
            _fuzzy_matches(
                phrases, mentions, known_names, list(columns).index(misspelt)
            )
        )

    key = F.concat_ws(":", F.lit(list(columns))[F.col("rank")], "form")
    spans = mentions.groupBy("question", "start", "end").agg(
        F.min("rank").alias("rank"), F.collect_set(key).alias("keys")
    )
    span = F.struct("rank", F.sort_array("keys").alias("keys"), "start", "end")
    question_spans = spans.groupBy("question").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    annotated = with_column_evaluated_once(
        tokenized.join(question_spans, "question", "left"),
        "spans",
        _outermost_spans(F.coalesce("spans", F.array())),
    )
    return materialize(
        annotated.select(
            "question", F.col("spans.keys").alias("named"), _question_skeleton(columns)
        ),
        "questions",
    )


def selected_rows(
    selections: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each selection to the rows whose ``columns`` match all of its ``named`` mentions.

    The join key is the most specific mention plus the ``on`` columns; other mentions are applied as a filter.
    A selection with no mentions matches every row with the same ``on`` values.
    """
    keys = F.array(
        F.lit(MATCH_ALL),
        *[F.concat(F.lit(f"{column}:"), normalize_name(column)) for column in columns],
    )
    keyed_rows = with_column_evaluated_once(
        rows, "_keys", F.array_compact(keys)
    ).withColumn("_key", F.explode("_keys"))
    keyed_selections = selections.withColumn(
        "_key", F.explode(F.coalesce(F.get("named", 0), F.array(F.lit(MATCH_ALL))))
    )
    if on:
        # Few composite keys are requested, so prefiltering keeps most rows out of the shuffle.
        keyed_rows, hashed_selections = (
            side.withColumn("_sought", F.xxhash64("_key", *on))
            for side in (keyed_rows, keyed_selections)
        )
        keyed_rows = prefilter_by_key_hash(
            keyed_rows, hashed_selections, "_sought"
        ).drop("_sought")
    joined = lookup_join(keyed_rows, keyed_selections, ["_key", *on], "inner")
    return joined.filter(
        F.forall("named", lambda mention_keys: F.arrays_overlap(mention_keys, "_keys"))
    ).drop("_key", "_keys")


def _candidate_phrases(questions: DataFrame, max_length: int) -> DataFrame:
    """Return word n-grams, from ``start`` to ``end`` inclusive, whose normalized ``form`` fits in ``max_length``."""
    return (
        questions.selectExpr("*", "posexplode(words) AS (start, first_word)")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {max_length}, size(words) - 1))) AS end",
        )
        .selectExpr(
            "question",
            "start",
            "end",
            "first_word",
            "concat_ws('', slice(words, start + 1, end - start + 1)) AS form",
        )
        .filter(F.length("form") <= max_length)
    )


def _fuzzy_matches(
    phrases: DataFrame, exact_matches: DataFrame, known_names: DataFrame, rank: int
) -> DataFrame:
    matched_spans = exact_matches.groupBy("question").agg(
        F.collect_list(F.struct("rank", "start", "end")).alias("taken")
    )
    is_unmatched = f"taken IS NULL OR forall(taken, name -> name.rank != {rank} AND (name.end < start OR end < name.start))"
    candidates = phrases.filter(
        ~F.col("first_word").isin(ORDINARY_WORDS)
        & (F.length("form") >= MIN_FUZZY_MATCH_LENGTH)
    )
    unmatched_phrases = materialize(
        candidates.join(matched_spans, "question", "left")
        .filter(is_unmatched)
        .drop("taken"),
        "phrases",
    )
    similar_names = find_fuzzy_matches(
        unmatched_phrases.select("form").distinct(),
        known_names.filter(F.col("rank") == rank),
        MAX_TYPOS,
    )
    matches = lookup_join(unmatched_phrases, similar_names, ["form"], "inner")
    ranked = matches.selectExpr(
        "*",
        "rank() OVER (PARTITION BY question ORDER BY distance, start, end DESC) AS place",
    )
    return ranked.filter("place = 1").selectExpr(
        "known_form AS form", "question", "start", "end", "rank"
    )


def _outermost_spans(spans: Column) -> Column:
    def strictly_contains(outer: Column, inner: Column) -> Column:
        return (
            (outer["start"] <= inner["start"])
            & (inner["end"] <= outer["end"])
            & (outer != inner)
        )

    return F.filter(
        spans,
        lambda span: ~F.exists(spans, lambda other: strictly_contains(other, span)),
    )


def _question_skeleton(columns: Sequence[str]) -> Column:
    placeholders = F.lit([f"<{column}>" for column in columns])

    def mask_mention(word: Column, index: Column) -> Column:
        mention = F.get(
            F.filter("spans", lambda span: index.between(span["start"], span["end"])), 0
        )
        return F.when(mention.isNull(), word).when(
            mention["start"] == index, placeholders[mention["rank"]]
        )

    return F.array_join(F.transform("words", mask_mention), " ").alias("skeleton")
