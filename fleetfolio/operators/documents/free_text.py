"""Extract fields from unstructured documents of any length, such as letters without a labelled cover page."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import markup
from fleetfolio.functions.arrays import let
from fleetfolio.functions.models import TextModel
from fleetfolio.functions.text import NUMBER, windows
from fleetfolio.operators.documents.contents import ELEMENTS
from fleetfolio.operators.documents.extraction import (
    MAX_PROMPT_DOCUMENT_CHARS,
    ModelExtractor,
    extract_labelled_fields,
    with_extracted_fields,
)
from fleetfolio.operators.documents.field_sets import (
    CERTIFICATE_FIELD_SET,
    DocumentField,
    FieldSet,
)
from fleetfolio.operators.documents.prose_rules import (
    CLAUSE_BOUNDARY_PATTERN,
    NEGATION_PATTERN,
    TRAILING_PERIOD_PATTERN,
    PROSE_RULES,
    ProseRule,
)
from fleetfolio.operators.relational import (
    with_column_evaluated_once,
    prefilter_by_key_hash,
    lookup_join,
)
from fleetfolio.sources.scratch import materialize


def extract_fields_with_model(
    documents: DataFrame,
    model: TextModel,
    field_set: FieldSet = CERTIFICATE_FIELD_SET,
    chunk_size: int = MAX_PROMPT_DOCUMENT_CHARS,
    overlap: int = 400,
) -> DataFrame:
    """Chunk the full text and prompt the model once per chunk, keeping each field's first non-null value."""
    chunk_array = windows(F.col("document_text"), chunk_size, overlap)
    chunks = documents.select(
        "file_path", F.posexplode_outer(chunk_array).alias("position", "document_text")
    )
    extracted = with_extracted_fields(
        chunks, field_set, ModelExtractor(model, limit=None)
    )
    first_values = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("position"))).alias(name)
        for name in field_set.names
    ]
    return extracted.groupBy("file_path").agg(*first_values)


def extract_fields_with_corpus(
    documents: DataFrame,
    field_set: FieldSet = CERTIFICATE_FIELD_SET,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Extract labelled fields from the full text and fill missing values from its clauses, without a model.

    A mention is a phrase that matches either the pattern of a labelled value in the corpus or the additional
    ``examples``, or the field's prose rule. Negated or qualified clauses are skipped. Mentions are ranked by
    whether their clause contains one of the field's cue words, then by earliest clause, then by longest phrase.
    """
    typed_values = {
        field.name: field.typed(F.col("printed")[field.name])
        for field in field_set.fields
    }
    raw_fields = extract_labelled_fields(F.col("document_text"), field_set.as_text())
    extracted = with_column_evaluated_once(documents, "printed", raw_fields)
    has_missing_fields = F.array_contains(
        F.array(*map(F.isnull, typed_values.values())), True
    )
    extracted = materialize(
        extracted.select(
            "file_path",
            "printed",
            F.when(has_missing_fields, _split_clauses()).alias("clauses"),
        ),
        "covers",
    )

    clauses = extracted.select(
        "file_path", F.posexplode("clauses").alias("clause", "text")
    )
    clauses = clauses.filter(~F.col("text").rlike(NEGATION_PATTERN)).withColumn(
        "text", F.regexp_replace("text", TRAILING_PERIOD_PATTERN, "")
    )
    labelled_fields = extracted.select("printed")
    if examples is not None:
        labelled_fields = labelled_fields.union(
            with_column_evaluated_once(examples, "printed", raw_fields).select(
                "printed"
            )
        )
    mentions = _find_phrases_by_pattern(clauses, labelled_fields).unionByName(
        _find_phrases_by_rule(clauses, field_set)
    )
    best_mentions = mentions.groupBy("file_path").agg(
        *map(_select_best_mention, field_set.fields)
    )
    merged_cols = [
        F.coalesce(value, name).alias(name) for name, value in typed_values.items()
    ]
    return extracted.join(best_mentions, "file_path", "left").select(
        "file_path", *merged_cols
    )


def _split_clauses() -> Column:
    """Split a document's prose into clauses, adding ``label: value`` pairs from tables with a header and one data row."""

    def format_labelled_cells(table: Column) -> Column:
        table_rows = F.transform(
            markup.inner_html(markup.without_hidden(table), "tr"), markup.row_cells
        )
        return let(
            table_rows,
            lambda rows: F.when(
                F.size(rows) == 2, F.zip_with(rows[0], rows[1], _labelled)
            ),
        )

    prose = F.expr(f"filter({ELEMENTS}, e -> e.type != 'table').content")
    cells = F.flatten(
        F.array_compact(F.transform("table_contents", format_labelled_cells))
    )
    return F.split(
        F.regexp_replace(
            F.concat_ws("\n", prose, cells), r"(?:\bminus |\u2212)(?=\d)", "-"
        ),
        CLAUSE_BOUNDARY_PATTERN,
    )


def _labelled(label: Column, value: Column) -> Column:
    return F.concat_ws(": ", label, value)


def _find_phrases_by_pattern(
    clauses: DataFrame, labelled_fields: DataFrame
) -> DataFrame:
    """Find n-grams that match a labelled value after digit masking. N-grams are built only where the first token matches."""
    values = (
        labelled_fields.select("printed.*")
        .unpivot([], None, "field", "phrase")
        .filter("phrase != ''")
    )
    patterns = materialize(
        values.select("field", _mask_digits("phrase").alias("look")).distinct(), "looks"
    )
    first_tokens = patterns.selectExpr(
        "substring_index(look, ' ', 1) AS opening", "size(split(look, ' ')) AS length"
    )
    first_tokens = first_tokens.withColumn(
        "opening", _strip_trailing_punctuation("opening")
    ).distinct()
    tokens = with_column_evaluated_once(
        clauses, "words", F.split("text", " ")
    ).selectExpr("*", "posexplode(words) AS (start, word)")
    tokens = prefilter_by_key_hash(
        tokens.withColumn("opening", _strip_trailing_punctuation(_mask_digits("word"))),
        first_tokens,
        "opening",
    )
    ngram = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    candidates = lookup_join(tokens, first_tokens, ["opening"], "inner").withColumn(
        "phrase", _strip_trailing_punctuation(ngram)
    )
    matches = lookup_join(
        candidates.withColumn("look", _mask_digits("phrase")),
        patterns,
        ["look"],
        "inner",
    )
    return matches.select(
        *clauses.columns, "field", "phrase", F.lit(True).alias("as_printed")
    )


def _find_phrases_by_rule(clauses: DataFrame, field_set: FieldSet) -> DataFrame:
    field_patterns = [
        (field.name, pattern)
        for field in field_set.fields
        for pattern in _get_prose_rule(field).shapes
    ]
    matches = [
        F.struct(
            F.lit(name).alias("field"),
            F.regexp_extract("text", pattern, 1).alias("phrase"),
        )
        for name, pattern in field_patterns
    ]
    return clauses.select(
        "*", F.inline(F.array(*matches)), F.lit(False).alias("as_printed")
    ).filter("phrase != ''")


def _select_best_mention(field: DocumentField) -> Column:
    rule = _get_prose_rule(field)
    phrase = F.col("phrase")
    if field.number_layout:
        numbers = F.regexp_extract_all(phrase, F.lit(NUMBER), 0).cast("array<double>")
        rule_value = (
            F.array_max(numbers) if rule.bound == "max" else F.array_min(numbers)
        )
    else:
        rule_value = (
            F.regexp_replace(phrase, ",? and ", ", ") if rule.is_list else phrase
        )
    has_cue = F.col("text").rlike(f"(?i){rule.cue}")
    value = F.when(F.col("as_printed"), field.typed(phrase)).otherwise(rule_value)
    ranking_key = F.struct(
        has_cue, -F.col("clause"), F.length(phrase), value.alias("value")
    )
    is_eligible = (
        (F.col("field") == field.name)
        & value.isNotNull()
        & (has_cue | F.lit(not rule.needs_cue))
    )
    return F.max(F.when(is_eligible, ranking_key))["value"].alias(field.name)


def _get_prose_rule(field: DocumentField) -> ProseRule:
    """Return the field's prose rule, defaulting to one that captures the text after its label."""
    label = re.escape(field.label)
    return PROSE_RULES.get(
        field.name, ProseRule(label, (f"(?i){label}(?::| is) (.+)",))
    )


def _mask_digits(phrase_col: str) -> Column:
    """Replace each digit sequence with 9, so unseen IDs and measurements match the patterns of known ones."""
    return F.regexp_replace(phrase_col, r"\d+", "9")


def _strip_trailing_punctuation(phrase: Column | str) -> Column:
    return F.regexp_replace(phrase, r"[,:]\z", "")
