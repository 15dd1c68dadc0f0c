"""Extract text, titles, element counts, tables and figure descriptions from parsed documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import let, running_total

ELEMENTS = "parsed.document.elements"
ELEMENT_SEPARATOR = "\n\n"


def document_text() -> Column:
    """Concatenate all element content, including table HTML, with blank lines; empty if there is none."""
    return F.concat_ws(ELEMENT_SEPARATOR, f"{ELEMENTS}.content")


def document_title() -> Column:
    """Return the first non-empty title."""
    return F.expr(
        f"get(filter({ELEMENTS}, e -> e.type = 'title' AND e.content != ''), 0).content"
    )


def filter_elements_by_type(element_type: str) -> Column:
    return F.filter(ELEMENTS, lambda element: element["type"] == element_type)


def assign_element_sections() -> Column:
    """Return the elements, each with a ``section`` field holding the most recent section header."""
    outline = F.struct(
        filter_elements_by_type("section_header")["content"].alias("headers"),
        running_total(
            F.expr(f"transform({ELEMENTS}, e -> IF(e.type = 'section_header', 1, 0))")
        ).alias("seen"),
    )

    def assign_sections(sections: Column) -> Column:
        def with_section(element: Column, header_count: Column) -> Column:
            return element.withField(
                "section", F.get(sections["headers"], header_count - 1)
            )

        return F.zip_with(ELEMENTS, sections["seen"], with_section)

    return let(outline, assign_sections)


def extract_document_contents(parsed: DataFrame) -> DataFrame:
    """Drop files with a parse error and add content and metadata columns from each parse tree.

    Counts and arrays derived from a null array are null rather than 0 or empty.
    """
    tables = filter_elements_by_type("table")
    figures = filter_elements_by_type("figure")
    return parsed.filter(F.isnull("parsed.error_status")).withColumns(
        {
            "file_name": F.col("parsed.metadata.file_metadata.file_name"),
            "parse_version": F.col("parsed.metadata.version"),
            "document_text": document_text(),
            "num_pages": F.array_size("parsed.document.pages"),
            "num_tables": F.array_size(tables),
            "num_figures": F.array_size(figures),
            "num_text_blocks": F.array_size(filter_elements_by_type("text")),
            "table_contents": tables["content"],
            "figure_descriptions": figures["description"],
        }
    )


def summarize_documents(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each document's page and element counts, title and text; all are null if parsing failed."""
    failed = F.isnotnull("parsed.error_status")
    return parsed.select(
        *passthrough_cols,
        failed.alias("failed"),
        F.array_size("parsed.document.pages").alias("num_pages"),
        F.array_size(ELEMENTS).alias("num_elements"),
        document_title().alias("title"),
        F.when(~failed, document_text()).alias("document_text"),
    )
