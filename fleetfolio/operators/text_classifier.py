"""Text classification with a decision list (Yarowsky, 1994).

Each unigram and bigram is a feature that predicts its most frequent label. A text gets the label
of its highest-scoring feature, so one strong feature decides regardless of text length. Training
takes two aggregation steps, and the model is a table that is joined, never collected to the driver.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.markup import strip_tags
from fleetfolio.functions.text import words, unigrams_and_bigrams
from fleetfolio.operators.relational import lookup_join

# Added to every text, so a text with no known words falls back to the most frequent label.
FALLBACK_FEATURE = ""

# The z-score for a 99% confidence interval.
CONFIDENCE_Z = 2.58

ROUTES = ("documents", "data")
DEFAULT_ROUTE = "documents"


def learn_rules(
    training_df: DataFrame, text_col: str, target_cols: Sequence[str]
) -> DataFrame:
    """Learn one rule (``target``, ``cue``, ``label``, ``reliability``) per target column and recurring feature."""
    labels = F.array(
        *[
            F.struct(F.lit(name).alias("target"), F.col(name).alias("label"))
            for name in target_cols
        ]
    )
    # Pre-aggregate by label combination to avoid duplicating every feature row for each target.
    feature_counts = (
        training_df.select(*target_cols, _explode_features(text_col))
        .groupBy("cue", *target_cols)
        .count()
    )
    by_target = feature_counts.select("cue", "count", F.inline(labels)).dropna()
    label_counts = by_target.groupBy("cue", "target", "label").agg(
        F.sum("count").alias("count")
    )
    feature_stats = label_counts.groupBy("cue", "target").agg(
        F.max(F.struct("count", "label")).alias("top"), F.sum("count").alias("texts")
    )
    recurring_features = feature_stats.filter(
        (F.col("texts") > 1) | (F.col("cue") == FALLBACK_FEATURE)
    )
    reliability = _wilson_lower_bound(F.col("top.count"), F.col("texts"))
    return recurring_features.select(
        "target", "cue", "top.label", reliability.alias("reliability")
    )


def apply_rules(
    rules: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    target_cols: Sequence[str],
) -> DataFrame:
    """Predict a label for each target, one row per key. Only targets with no training examples are null."""
    matched_rules = lookup_join(
        df.select(*keys, _explode_features(text_col)), rules, ["cue"]
    )
    label_scores = matched_rules.groupBy(*keys, "target", "label").agg(
        F.max("reliability").alias("reliability")
    )
    best_labels = [
        F.max(F.when(F.col("target") == name, F.struct("reliability", "label")))[
            "label"
        ].alias(name)
        for name in target_cols
    ]
    return label_scores.groupBy(*keys).agg(*best_labels)


def route_questions(questions: DataFrame, trained_until: datetime) -> DataFrame:
    """Route each question to ``documents`` or ``data``, training on labelled ones asked before ``trained_until``."""
    is_training_row = (
        (F.col("asked_at") < trained_until)
        & F.col("route").isin(*ROUTES)
        & F.isnotnull("question")
    )
    rules = learn_rules(questions.filter(is_training_row), "question", ["route"])
    flagged_questions = questions.withColumn(
        "worded", F.array_size(words("question")) > 0
    )
    predictions = apply_rules(
        rules, flagged_questions, ["question_id", "worded"], "question", ["route"]
    )
    route = F.coalesce(F.when(F.col("worded"), F.col("route")), F.lit(DEFAULT_ROUTE))
    return predictions.select("question_id", route.alias("predicted_route"))


def _explode_features(text_col: str) -> Column:
    plain_text = strip_tags(F.coalesce(text_col, F.lit("")), " ")
    return F.explode(
        F.array_append(unigrams_and_bigrams(plain_text), FALLBACK_FEATURE)
    ).alias("cue")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson lower bound on a feature's precision, so rare features don't outrank well-supported ones."""
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * F.sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
