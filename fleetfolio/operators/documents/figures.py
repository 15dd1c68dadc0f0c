"""Generate searchable, self-contained descriptions of the figures in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.models import TextModel
from fleetfolio.operators.documents.contents import (
    document_title,
    assign_element_sections,
)

INSTRUCTION = "Rewrite these notes on a technical drawing as one descriptive sentence. Add no facts.\n"


def figure_descriptions(
    documents: DataFrame, model: TextModel | None = None
) -> DataFrame:
    """Build a self-contained description of each figure from its caption, its section and the report's equipment.

    ``documents`` must contain a parse tree and certificate fields. A figure without a caption is described by
    its context alone. If ``model`` is given, it rewrites the templated description.
    """
    figures = documents.withColumn("title", document_title()).select(
        "*", F.posexplode(_get_figures_with_sections()).alias("figure_index", "figure")
    )
    equipment = F.nullif(
        F.concat_ws(" ", "manufacturer", "equipment_type", "model_number"), F.lit("")
    )
    cleaned_caption = F.nullif(
        F.regexp_replace("figure.caption", r"(?i)\Afig(ure|\.) ?\d+[.:]? ?|\.\z", ""),
        F.lit(""),
    )
    base_description = F.concat_ws(
        " ",
        F.concat(
            F.coalesce(cleaned_caption, F.lit("Drawing without a caption")), F.lit(".")
        ),
        _format_sentence("It shows the ", equipment),
        _format_sentence("It is on page ", F.col("figure.page")),
        _format_sentence("Section: ", F.col("figure.section")),
        _format_sentence("Report: ", F.col("title")),
    )
    description = (
        model(F.concat(F.lit(INSTRUCTION), base_description))
        if model
        else base_description
    )
    return figures.select(
        "file_path",
        "figure_index",
        "figure.*",
        "model_number",
        description.alias("description"),
    )


def _get_figures_with_sections() -> Column:
    """Return each figure's page, nearest preceding section header and caption."""
    figures = F.filter(
        assign_element_sections(), lambda element: element["type"] == "figure"
    )
    field_mapping = {"page": "page", "section": "section", "caption": "description"}
    return F.transform(
        figures,
        lambda figure: F.struct(
            *[figure[source].alias(target) for target, source in field_mapping.items()]
        ),
    )


def _format_sentence(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), value.cast("string"), F.lit("."))
