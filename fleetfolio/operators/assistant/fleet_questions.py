"""Answer questions about the installed fleet using the metric model and the selected assets' reports.

Questions that select the same assets are batched, and all questions share a single scan of the asset model.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.text import ascii_lower
from fleetfolio.operators.assistant import wording
from fleetfolio.operators.assistant.mentions import selected_rows, with_entity_mentions
from fleetfolio.operators.documents import report_tables
from fleetfolio.operators.fleet.assets import PRODUCT_LINE_KEY, deduplicate_certificates
from fleetfolio.operators.fleet.views import FleetViews
from fleetfolio.operators.metrics import MetricModel, ViewResolver
from fleetfolio.operators.relational import with_column_evaluated_once, lookup_join
from fleetfolio.sources.scratch import materialize

# Dimensions whose values are entity names, most specific first.
ENTITY_COLUMNS = (
    "manufacturer facility_name city equipment_type material_type safety_rating certified_ip_rating voltage_rating "
    "region facility_type"
).split()
FILTER_COLUMNS = [
    *ENTITY_COLUMNS,
    *dict.fromkeys(column for column, _, _ in wording.STATES),
]
TOTAL = "total"
CLAUSE_SEPARATOR = r"(?i)(?:,?\s+and\s+(?=what|which|how|list|give|show)|[?;]\s+(?=also|and|what|which|list|give|show))"


def answer_metric_questions(
    questions: DataFrame, model: MetricModel, views: ViewResolver
) -> DataFrame:
    """Answer single-measure questions, adding ``measure``, ``dimension``, ``dimension_value`` and ``value``.

    Assets are filtered by the entities and states mentioned, and an unknown entity matches no assets. An ungrouped
    question yields one row with dimension ``total``. Questions about reports or undefined measures yield no rows.
    """
    assets = _materialize_assets(views(model.joined_view or model.source))
    requests = materialize(
        _parse_metric_requests(
            with_entity_mentions(questions, assets, ENTITY_COLUMNS), model
        ),
        "data-questions",
    )
    requested_measures = {
        row.measure for row in requests.select("measure").distinct().collect()
    }
    measures = {
        field.name: F.expr(field.sql).cast("double")
        for field in model.measures
        if field.name in requested_measures
    }
    measure_map = _to_map_column(measures).cast("map<string, double>").alias("figures")

    matched_assets = selected_rows(
        requests.select("named", "dimension").distinct(), assets, FILTER_COLUMNS
    )
    dimension_value = _to_map_column(
        {field.name: F.expr(field.sql).cast("string") for field in model.dimensions}
    )[F.col("dimension")]
    aggregates = matched_assets.groupBy(
        "named", "dimension", dimension_value.alias("dimension_value")
    ).agg(measure_map)
    (empty_defaults,) = assets.limit(0).agg(measure_map).first()

    answers = lookup_join(requests, aggregates, ["named", "dimension"]).filter(
        f"figures IS NOT NULL OR dimension = '{TOTAL}'"
    )
    measure_map = F.coalesce(
        "figures",
        _to_map_column(
            {
                name: F.lit(value).cast("double")
                for name, value in empty_defaults.items()
            }
        ),
    )
    answers = answers.select(
        "question",
        "measure",
        "dimension",
        "dimension_value",
        measure_map[F.col("measure")].alias("value"),
    )
    return lookup_join(questions, answers, ["question"], "inner")


def answer_hybrid_questions(
    questions: DataFrame, views: FleetViews, reports: DataFrame
) -> DataFrame:
    """Answer questions that both filter installed assets and ask about their ``reports``.

    Returns the question's data and document clauses, plus the asset count and requested ``findings`` for each
    governing certificate. Assets without a certificate share one row, and an empty selection also yields one row.
    """
    assets = _materialize_assets(views.asset_model())
    skeleton = F.col("skeleton")
    requests = with_entity_mentions(questions, assets, ENTITY_COLUMNS).filter(
        skeleton.rlike(wording.INSTALLED)
    )
    requests = requests.select(
        "question",
        _parse_filters(skeleton),
        _first_match(skeleton, wording.FINDINGS).alias("finding"),
    )
    requests = materialize(requests.dropna(), "mixed-questions")

    citation_columns = ["file_path", *PRODUCT_LINE_KEY, *report_tables.CITATION_COLUMNS]
    product_line_counts = (
        selected_rows(requests.select("named").distinct(), assets, FILTER_COLUMNS)
        .groupBy("named", *PRODUCT_LINE_KEY)
        .count()
    )
    certificates = deduplicate_certificates(views.certificates).select(
        *PRODUCT_LINE_KEY, F.struct(*citation_columns).alias("cited")
    )
    asset_counts = (
        lookup_join(product_line_counts, certificates, PRODUCT_LINE_KEY)
        .groupBy("named", "cited")
        .agg(F.sum("count").alias("assets"))
    )
    findings = lookup_join(
        asset_counts.select("named", "assets", "cited.*"),
        _extract_findings(reports),
        ["file_path"],
    )

    clauses = F.split(F.trim("question"), CLAUSE_SEPARATOR, 2)
    return lookup_join(
        questions, lookup_join(requests, findings, ["named"]), ["question"], "inner"
    ).select(
        "question_id",
        clauses[0].alias("data_part"),
        F.coalesce(
            F.get(clauses, 1),
            F.concat(F.lit("their "), F.translate("finding", "_", " ")),
        ).alias("document_part"),
        *citation_columns,
        F.zeroifnull("assets").alias("total_assets"),
        F.coalesce(F.col("findings")[F.col("finding")], F.array()).alias("findings"),
    )


def _materialize_assets(assets: DataFrame) -> DataFrame:
    risk = (
        F.substring_index("risk_level", " ", 1)
        if "risk_level" in assets.columns
        else F.lit(None).cast("string")
    )
    return materialize(assets.withColumn("risk", risk), "assets")


def _parse_metric_requests(questions: DataFrame, model: MetricModel) -> DataFrame:
    """Parse the group-by dimension, then the measure, then state filters, each from the text not yet consumed."""
    dimension_patterns = {
        field.name: f"{field.name.replace('_', ' ')}(?:e?s)?"
        for field in model.dimensions
    }
    # Try dimensions with custom patterns first, in declaration order: "site type" before "site".
    dimension_patterns = {
        name: wording.DIMENSIONS.get(name, dimension_patterns[name])
        for name in wording.DIMENSIONS | dimension_patterns
        if name in dimension_patterns
    }
    group_by_patterns = {
        name: rf"{wording.GROUPED_BY} (?:{pattern})\b"
        for name, pattern in dimension_patterns.items()
    }
    measure_patterns = {
        name: pattern
        for name, pattern in wording.MEASURES.items()
        if name in {field.name for field in model.measures}
    }

    remaining = F.col("rest")
    requests = questions.filter(
        ~F.col("skeleton").rlike(wording.ABOUT_REPORTS)
    ).withColumn("rest", F.col("skeleton"))
    for column, patterns in (
        ("dimension", group_by_patterns),
        ("measure", measure_patterns),
    ):
        requests = with_column_evaluated_once(
            requests, column, _first_match(remaining, patterns)
        )
        matched_pattern = _to_map_column(
            {name: F.lit(rf"\w*(?:{pattern})\w*") for name, pattern in patterns.items()}
        )[F.col(column)]
        requests = with_column_evaluated_once(
            requests,
            "rest",
            F.coalesce(F.regexp_replace(remaining, matched_pattern, "<>"), remaining),
        )
    is_supported = F.isnotnull("measure") & ~remaining.rlike(
        "|".join([wording.MEAN, wording.SHARE, *group_by_patterns.values()])
    )
    return (
        requests.filter(is_supported)
        .select("question", "measure", "dimension", _parse_filters(remaining))
        .fillna(TOTAL)
    )


def _parse_filters(text: Column) -> Column:
    """Append the state filters in ``text`` to ``named``. For an unknown entity, prepend a key that matches no rows."""
    state_filters = [
        F.when(text.rlike(pattern), F.array(F.lit(f"{column}:{value}")))
        for column, value, pattern in wording.STATES
    ]
    has_unknown_entity = text.rlike(wording.UNKNOWN_NAME) | (
        text.rlike(wording.UNKNOWN_OBJECT) & (F.size("named") == 0)
    )
    return F.array_compact(
        F.concat(
            F.array(F.when(has_unknown_entity, F.array(F.lit("?")))),
            "named",
            F.array(*state_filters),
        )
    ).alias("named")


def _extract_findings(reports: DataFrame) -> DataFrame:
    tolerances = report_tables.extract_table_records(
        report_tables.TOLERANCE_HEADERS, "feature"
    )
    mounting_tolerances = F.filter(
        tolerances, lambda row: ascii_lower(row["feature"]).contains("mounting surface")
    )
    findings_by_type = {
        "failed_tests": F.col("failed_tests"),
        "tolerances": mounting_tolerances["tolerance_text"],
        "materials": report_tables.extract_table_records(
            report_tables.MATERIAL_HEADERS, "component", "material"
        )["material"],
    }
    findings = _to_map_column(
        {
            name: F.sort_array(F.array_compact(values))
            for name, values in findings_by_type.items()
        }
    )
    return report_tables.with_test_summary(reports).select(
        "file_path", findings.alias("findings")
    )


def _first_match(text: Column, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(text.rlike(pattern), name) for name, pattern in patterns.items()]
    )


def _to_map_column(values: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(
        F.lit(list(values)).cast("array<string>"), F.array(*values.values())
    )
