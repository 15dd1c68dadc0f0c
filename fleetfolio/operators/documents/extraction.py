"""Extract typed fields from document text using label rules or a language model.

An *extractor* is any callable that takes a text column and a field set and returns a struct column of those fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import markup
from fleetfolio.functions.arrays import let, lookup_by_name
from fleetfolio.functions.json_text import (
    parse_strict_json,
    json_number,
    extract_json_numbers,
)
from fleetfolio.functions.models import TextModel
from fleetfolio.functions.text import ascii_lower
from fleetfolio.operators.documents.field_sets import CERTIFICATE_FIELD_SET, FieldSet
from fleetfolio.operators.relational import with_column_evaluated_once

Extractor = Callable[[Column, FieldSet], Column]

# Maximum document length per prompt, in code points. Pass ``None`` as the limit to disable truncation.
MAX_PROMPT_DOCUMENT_CHARS = 8000


def truncate_text(
    text: Column, limit: int | None = MAX_PROMPT_DOCUMENT_CHARS
) -> Column:
    return text if limit is None else text.substr(1, limit)


def build_prompt_prefix(field_set: FieldSet) -> str:
    """Build the instructions, examples and field list that precede the document in a prompt."""
    lines = [
        f"You are reading this {field_set.document_kind} for a database.",
        "Answer with one bare JSON object and nothing around it. Write null for a field that is not found.",
        *[
            f"Example {field.name}: {' | '.join(field.examples)}"
            for field in field_set.fields
            if field.examples
        ],
        "The object has these keys:",
        *[
            f"- {field.name} ({'number' if field.number_layout else 'text'})"
            for field in field_set.fields
        ],
    ]
    return "\n".join(lines) + "\n\nThe text follows.\n"


def build_prompt(
    text: Column, field_set: FieldSet, limit: int | None = MAX_PROMPT_DOCUMENT_CHARS
) -> Column:
    """Build the extraction prompt for ``text``, or return null if the text is null."""
    return F.concat(F.lit(build_prompt_prefix(field_set)), truncate_text(text, limit))


def build_document_prompts(
    documents: DataFrame, *field_sets: FieldSet, limit: int = MAX_PROMPT_DOCUMENT_CHARS
) -> DataFrame:
    """Build one prompt per document and field set, flagging documents that were truncated."""
    text = F.col("document_text")
    excerpts = documents.select(
        "file_path",
        truncate_text(text, limit).alias("excerpt"),
        (F.length(text) > limit).alias("truncated"),
    )
    prompts = [
        F.struct(
            F.lit(field_set.name).alias("field_set"),
            build_prompt(F.col("excerpt"), field_set, None).alias("prompt"),
        )
        for field_set in field_sets
    ]
    return excerpts.select("*", F.inline(F.array(*prompts))).select(
        "file_path", "field_set", "excerpt", "truncated", "prompt"
    )


def extract_labelled_fields(text: Column, field_set: FieldSet) -> Column:
    """Extract fields from two-cell (label, value) table rows in the text.

    Labels are matched case-insensitively and the first matching row is used. Empty values become null,
    as do numbers that do not match their field's ``number_layout``.
    """

    def extract_from_rows(rows: Column) -> Column:
        def lookup_fields(labels: Column) -> Column:
            values = {
                field: F.get(lookup_by_name(labels, rows, field.label.lower()), 1)
                for field in field_set.fields
            }
            return F.struct(
                *[
                    field.typed(value).alias(field.name)
                    for field, value in values.items()
                ]
            )

        return let(
            F.transform(rows, lambda cells: ascii_lower(F.get(cells, 0))), lookup_fields
        )

    return let(
        F.transform(
            markup.two_cell_rows(let(text, markup.without_hidden)), markup.row_cells
        ),
        extract_from_rows,
    )


def parse_response_fields(response: Column, field_set: FieldSet) -> Column:
    """Parse the fields in a model response, or return null if it is not a single complete JSON object.

    A type mismatch affects only that field: a numeric field becomes null, and a text
    field takes the value's JSON text.
    """
    numeric_fields = [field.name for field in field_set.fields if field.number_layout]

    def parse_fields(
        text: Column, numeric_type: str, parse_number: Callable[[Column, str], Column]
    ) -> Column:
        def cast_fields(parsed: Column) -> Column:
            values = [
                (
                    parse_number(parsed[name], name)
                    if name in numeric_fields
                    else parsed[name]
                ).alias(name)
                for name in field_set.names
            ]
            return F.when(parsed.isNotNull(), F.struct(*values))

        schema_fields = [
            f"`{name}`: {numeric_type if name in numeric_fields else 'string'}"
            for name in field_set.names
        ]
        return let(
            parse_strict_json(text, f"struct<{', '.join(schema_fields)}>"), cast_fields
        )

    def parse_with_fallback(text: Column) -> Column:
        # Variant parsing distinguishes numbers from strings in one pass, but rejects objects with duplicate keys.
        single_pass_result = parse_fields(
            text, "variant", lambda value, _: json_number(value)
        )
        numbers = extract_json_numbers(text, numeric_fields)
        two_pass_result = parse_fields(
            text,
            "string",
            lambda value, name: F.when(
                value.try_cast("double") == numbers[name], numbers[name]
            ),
        )
        return (
            F.coalesce(single_pass_result, two_pass_result)
            if numeric_fields
            else single_pass_result
        )

    return let(response, parse_with_fallback)


def make_offline_model(field_set: FieldSet) -> TextModel:
    """Create a deterministic language model stub that responds with the prompt's labelled fields as JSON."""
    return lambda prompt: F.when(
        prompt.isNotNull(),
        F.to_json(
            extract_labelled_fields(prompt, field_set), {"ignoreNullFields": "false"}
        ),
    )


@dataclass(frozen=True)
class LabelExtractor:
    """The default extractor. Equivalent to using the offline model, without the JSON round trip."""

    limit: int | None = MAX_PROMPT_DOCUMENT_CHARS

    def __call__(self, text: Column, field_set: FieldSet) -> Column:
        return extract_labelled_fields(truncate_text(text, self.limit), field_set)


@dataclass(frozen=True)
class ModelExtractor:
    """Extractor that calls a model once per document and parses its response."""

    model: TextModel
    limit: int | None = MAX_PROMPT_DOCUMENT_CHARS

    def __call__(self, text: Column, field_set: FieldSet) -> Column:
        return parse_response_fields(
            self.model(build_prompt(text, field_set, self.limit)), field_set
        )


def with_extracted_fields(
    documents: DataFrame,
    field_set: FieldSet = CERTIFICATE_FIELD_SET,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Add one column per field, extracted from ``document_text``."""
    fields = (extractor or LabelExtractor())(F.col("document_text"), field_set)
    return with_column_evaluated_once(documents, "_fields", fields).selectExpr(
        *documents.columns, "_fields.*"
    )


def generate_model_responses(
    documents: DataFrame,
    field_set: FieldSet = CERTIFICATE_FIELD_SET,
    model: TextModel | None = None,
    limit: int | None = MAX_PROMPT_DOCUMENT_CHARS,
) -> DataFrame:
    """Call the model once per document with non-null text and return the raw responses."""
    excerpts = with_column_evaluated_once(
        documents, "excerpt", truncate_text(F.col("document_text"), limit)
    ).filter("excerpt IS NOT NULL")
    response = (model or make_offline_model(field_set))(
        build_prompt(F.col("excerpt"), field_set, None)
    )
    return excerpts.select(
        "file_path",
        F.length("excerpt").alias("excerpt_length"),
        response.alias("reply"),
    )


def decode_responses(
    responses: DataFrame, field_set: FieldSet = CERTIFICATE_FIELD_SET
) -> DataFrame:
    """Decode each stored response into typed fields. Unparseable responses are kept and flagged as ``malformed``."""
    decoded = with_column_evaluated_once(
        responses, "_fields", parse_response_fields(F.col("reply"), field_set)
    )
    passthrough_cols = [
        name for name in ("file_path", "file_name") if name in responses.columns
    ]
    return decoded.selectExpr(
        *passthrough_cols, "_fields IS NULL AS malformed", "_fields.*"
    )
