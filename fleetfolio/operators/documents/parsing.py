"""Parse file bytes, or a parsing service's JSON, into one typed tree of pages and elements per file.

A *parser* is any callable that takes the content and path columns and returns a column of ``PARSE_TREE_TYPE``.
An unparseable file gets an ``error_status`` and never fails the job. None of these transformations shuffle,
so they work on both streaming and batch DataFrames.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions import markup
from fleetfolio.functions.arrays import let, running_total
from fleetfolio.functions.json_text import parse_strict_json, json_string
from fleetfolio.functions.text import file_name
from fleetfolio.operators.relational import with_column_evaluated_once

Parser = Callable[[Column, Column], Column]

DOCUMENT_TYPE = """struct<
    pages: array<struct<page: int>>,
    elements: array<struct<type: string, page: int, content: string, description: string>>>"""
METADATA_TYPE = "struct<version: string, file_metadata: struct<file_name: string>>"
ERROR_TYPE = "struct<reason: string, message: string>"
PARSE_TREE_TYPE = f"struct<document: {DOCUMENT_TYPE}, metadata: {METADATA_TYPE}, error_status: {ERROR_TYPE}>"

# Maps HTML block tags to element types.
ELEMENT_TYPES = {
    "h1": "title",
    "h2": "section_header",
    "p": "text",
    "table": "table",
    "figure": "figure",
}
PAGE_TAG = "section"


@dataclass(frozen=True)
class LayoutParser:
    """Parser for files that store their layout as UTF-8 HTML, with one ``section`` per page.

    A table keeps its HTML source as content, a figure's text becomes its description, and other blocks
    are converted to plain text.
    """

    element_types: Mapping[str, str] = field(default_factory=ELEMENT_TYPES.copy)
    describe_figures: bool = True
    version: str = "layout-1"

    def __call__(self, content: Column, path: Column) -> Column:
        text = content.cast("string")
        error = F.coalesce(
            F.when(
                ~F.is_valid_utf8(text).eqNullSafe(True),
                make_parse_error("invalid_utf8"),
            ),
            F.when(~markup.is_complete_html(text), make_parse_error("incomplete_html")),
        )
        return self.tree(text, path, error)

    def tree(self, text: Column, path: Column, error: Column) -> Column:
        """Build a parse tree from HTML text. Its ``document`` is null where ``error`` is not null."""
        metadata = F.struct(F.lit(self.version), F.struct(file_name(path)))

        def build_tree(file: Column) -> Column:
            return F.struct(
                F.when(file["fault"].isNull(), self._document(file["text"])),
                metadata,
                file["fault"],
            )

        return let(F.struct(text.alias("text"), error.alias("fault")), build_tree).cast(
            PARSE_TREE_TYPE
        )

    def _document(self, text: Column) -> Column:
        blocks = markup.blocks(text, "|".join(self.element_types), PAGE_TAG)
        return let(F.transform(blocks, self._classified), self._pages_and_elements)

    def _classified(self, block: Column) -> Column:
        """Annotate a block with its ``kind``: an element type, a page start, or null if it is hidden."""
        kinds = {**self.element_types, PAGE_TAG: PAGE_TAG}
        kind_by_tag = F.map_from_arrays(F.lit(list(kinds)), F.lit(list(kinds.values())))
        return F.struct(
            F.try_element_at(kind_by_tag, markup.tag_name(block)).alias("kind"),
            block.alias("source"),
        )

    def _pages_and_elements(self, blocks: Column) -> Column:
        def build_document(page_numbers: Column) -> Column:
            pages = F.transform(
                F.array_remove(F.array_distinct(page_numbers), 0),
                lambda number: F.struct(number),
            )
            return F.struct(
                pages, F.array_compact(F.zip_with(blocks, page_numbers, self._element))
            )

        is_page_start = F.transform(
            blocks["kind"], lambda kind: kind.eqNullSafe(PAGE_TAG)
        )
        return let(running_total(is_page_start), build_document)

    def _element(self, block: Column, page: Column) -> Column:
        kind, source = block["kind"], block["source"]
        text = markup.plain_text(source)
        content = F.when(kind == "table", source).when(kind != "figure", text)
        description = F.when(
            (kind == "figure") & self.describe_figures, F.nullif(text, F.lit(""))
        )
        return F.when(kind != PAGE_TAG, F.struct(kind, page, content, description))


def parse_files(
    files: DataFrame,
    parser: Parser | None = None,
    content: str = "file_content",
    path: str = "file_path",
) -> DataFrame:
    """Add a ``parsed`` column containing each file's parse tree."""
    return with_column_evaluated_once(
        files, "parsed", (parser or LayoutParser())(F.col(content), F.col(path))
    )


def decode_parse_trees(df: DataFrame, json_col: str = "parsed_doc") -> DataFrame:
    """Replace a parsing service's JSON column (string or variant) with a ``parsed`` column holding the parse tree.

    Text that is not a JSON object gets the error reason ``invalid_json``. An error reported by the service,
    either a string or a list of page errors, gets the reason ``error_status`` even if it is empty.
    """

    def build_tree(response: Column) -> Column:
        service_error = response["error_status"]
        message = F.coalesce(
            json_string(service_error),
            F.try_variant_get(service_error, "$[0].error_message", "string"),
        )
        error = F.when(response.isNull(), make_parse_error("invalid_json")).when(
            service_error.isNotNull() & ~F.is_variant_null(service_error),
            make_parse_error("error_status", message),
        )
        return F.struct(response["document"], response["metadata"], error).cast(
            PARSE_TREE_TYPE
        )

    text = F.to_json(json_col) if dict(df.dtypes)[json_col] == "variant" else json_col
    response_schema = f"struct<document: {DOCUMENT_TYPE}, metadata: {METADATA_TYPE}, error_status: variant>"
    return with_column_evaluated_once(
        df, "parsed", let(parse_strict_json(text, response_schema), build_tree)
    ).drop(json_col)


def explode_elements(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per element in reading order. A file that failed to parse produces one row with index -1."""
    failed = F.isnotnull("parsed.error_status").alias("failed")
    elements = F.posexplode_outer("parsed.document.elements").alias(
        "element_index", "element"
    )
    return (
        parsed.select("file_path", *passthrough_cols, failed, elements)
        .filter("failed OR element_index IS NOT NULL")
        .selectExpr(
            "file_path",
            "coalesce(element_index, -1) AS element_index",
            "failed",
            "element.type AS element_type",
            "element.page",
            "element.content",
            "element.description",
            *passthrough_cols,
        )
    )


def get_failed_files(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the files that failed to parse, with the error reason and message, if any."""
    failed_files = parsed.filter(F.isnotnull("parsed.error_status"))
    return failed_files.select("file_path", "parsed.error_status.*", *passthrough_cols)


def make_parse_error(reason: str, message: Column | None = None) -> Column:
    """Build the ``error_status`` struct for a parse tree."""
    return F.struct(F.lit(reason), F.lit(message)).cast(ERROR_TYPE)
