"""Extractive question answering over reports, citing the certificate, model, page and section.

Throughout this module, ``reports`` includes the document tree, its contents and the certificate fields.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.functions.arrays import lookup_by_name
from fleetfolio.functions.status import CONDITIONAL
from fleetfolio.functions.text import words
from fleetfolio.operators.assistant import wording
from fleetfolio.operators.assistant.mentions import selected_rows, with_entity_mentions
from fleetfolio.operators.documents import report_tables
from fleetfolio.operators.documents.contents import assign_element_sections
from fleetfolio.operators.documents.report_tables import CITATION_COLUMNS, TEST_HEADERS
from fleetfolio.operators.fleet.assets import PRODUCT_LINE_KEY
from fleetfolio.operators.relational import with_column_evaluated_once, lookup_join
from fleetfolio.operators.search.answers import NO_ANSWER_MESSAGE, format_citation
from fleetfolio.sources.scratch import materialize

# Entity columns that a question can mention, most specific first.
ENTITY_COLUMNS = (*CITATION_COLUMNS, *PRODUCT_LINE_KEY)
DAYS_TO_CORRECT = 90
NO_CONDITIONAL_REPORTS_MESSAGE = (
    "No report with a conditional certificate matches this question."
)
NO_FAILED_TESTS_MESSAGE = "No test is recorded as failed."
# Synthetic term for statements that report a failed test or that no test failed.
FAILURE_TERM = "#failure"
STEM_LENGTH = 5
TERM_BUCKETS = 2**16


def extract_answers(
    reports: DataFrame, questions: DataFrame, min_overlap: float = 0.6
) -> DataFrame:
    """Answer each question from the table rows and sentences of a single report, without a language model.

    The report must match every entity mentioned; manufacturers are fuzzy-matched. A statement counts as evidence
    if it covers at least ``min_overlap`` of the question's IDF-weighted terms, ignoring terms found in no report.
    The best evidence is quoted from the latest of the ``matching_reports`` if the question asks for it. Otherwise,
    reports are ranked by overlap, then tables over prose, then highest certification ID. Questions about why a
    certificate is conditional get an explanation. Fleet-wide questions cannot be answered from a single report.
    """
    reports = _materialize_reports(reports)
    parsed_questions = with_entity_mentions(
        questions, reports, ENTITY_COLUMNS, misspelt="manufacturer"
    )
    exclude_pattern = "|".join(
        [wording.WHY_CONDITIONAL, wording.UNKNOWN_NAME, wording.ABOUT_FLEET]
    )
    factual_questions = parsed_questions.filter(
        ~F.col("skeleton").rlike(exclude_pattern)
    )
    explanations = _build_explanations(parsed_questions, reports).selectExpr(
        "*", "explanation AS answer", "failed_tests AS evidence"
    )

    output_columns = [
        "answer",
        "file_path",
        *CITATION_COLUMNS,
        "page",
        "section",
        "evidence",
    ]
    explanations = _select_best_report(explanations, ["question"], [], output_columns)
    joined = lookup_join(
        questions,
        _retrieve_quotations(
            factual_questions, reports, min_overlap, output_columns
        ).unionByName(explanations),
        ["question"],
    )
    answers = joined.select(
        "question_id",
        F.isnotnull("answer").alias("found"),
        *output_columns,
        "matching_reports",
    )
    return answers.fillna({"answer": NO_ANSWER_MESSAGE})


def explain_conditional_certifications(
    reports: DataFrame, questions: DataFrame
) -> DataFrame:
    """Answer questions about why a certification is conditional, with one explanation per matching report.

    A question that matches no conditional report yields one row with a fallback message.
    """
    reports = _materialize_reports(reports)
    why_questions = questions.filter(
        F.array_join(words("question"), " ").rlike(wording.WHY_CONDITIONAL)
    )
    explanations = _build_explanations(
        with_entity_mentions(
            why_questions, reports, ENTITY_COLUMNS, misspelt="manufacturer"
        ),
        reports,
    )
    output_columns = [
        "file_path",
        *PRODUCT_LINE_KEY,
        *CITATION_COLUMNS,
        "failed_tests",
        "due_date",
        "page",
        "section",
        "explanation",
    ]
    answers = lookup_join(why_questions, explanations, ["question"]).select(
        "question_id", *output_columns
    )
    return answers.fillna({"explanation": NO_CONDITIONAL_REPORTS_MESSAGE})


def _materialize_reports(reports: DataFrame) -> DataFrame:
    enriched = report_tables.with_report_date(reports).withColumn(
        "elements", assign_element_sections()
    )
    return materialize(
        enriched.select(
            "file_path",
            *ENTITY_COLUMNS,
            "certification_status",
            "report_date",
            "elements",
        ),
        "reports",
    )


def _build_explanations(questions: DataFrame, reports: DataFrame) -> DataFrame:
    skeleton = F.col("skeleton")
    has_unknown_entity = skeleton.rlike(wording.UNKNOWN_NAME) | (
        skeleton.rlike(wording.UNKNOWN_OBJECT) & (F.size("named") == 0)
    )
    why_questions = questions.filter(
        skeleton.rlike(wording.WHY_CONDITIONAL) & ~has_unknown_entity
    ).select("question", "named")

    conditional = reports.filter(F.col("certification_status") == CONDITIONAL)
    conditional = with_column_evaluated_once(
        conditional,
        "tables",
        F.filter("elements", lambda element: element["type"] == "table"),
    )
    tests = report_tables.extract_table_records(TEST_HEADERS, "test_name")
    failures = F.filter(tests, lambda test: report_tables.has_failed(test["result"]))
    conditional = with_column_evaluated_once(
        conditional.withColumn("table_contents", F.col("tables.content")),
        "failures",
        failures,
    )

    def format_failure(test: Column) -> Column:
        measured, threshold = (
            F.coalesce(test[name], F.lit("not given"))
            for name in ("measured", "threshold")
        )
        return F.format_string(
            "It failed %s (measured %s, threshold %s).",
            test["test_name"],
            measured,
            threshold,
        )

    table = F.get("tables", F.get("failures", 0)["table_index"])
    due_date = F.date_add("report_date", DAYS_TO_CORRECT)
    enriched = conditional.withColumns(
        {"page": table["page"], "section": table["section"], "due_date": due_date}
    )
    explanation = F.concat_ws(
        " ",
        F.concat(_format_report_subject(), F.lit(" gives a conditional certificate.")),
        F.when(F.size("failures") == 0, NO_FAILED_TESTS_MESSAGE),
        F.transform("failures", format_failure),
        F.lit(f"Corrective action is due within {DAYS_TO_CORRECT} days of the report."),
        F.concat(
            F.lit("The deadline is "), F.col("due_date").cast("string"), F.lit(".")
        ),
    )
    explanations = enriched.withColumns(
        {"failed_tests": F.sort_array("failures.test_name"), "explanation": explanation}
    )
    return selected_rows(why_questions, explanations, ENTITY_COLUMNS)


def _retrieve_quotations(
    questions: DataFrame,
    reports: DataFrame,
    min_overlap: float,
    output_columns: list[str],
) -> DataFrame:
    """Retrieve each question's best quote, scoring only statements that match its entities and one of its rarest terms."""
    questions = materialize(
        questions.select(
            "question",
            "named",
            _topic_terms(),
            F.col("skeleton").rlike(wording.LATEST).alias("latest"),
        ),
        "topics",
    )
    term_buckets = (
        questions.select(F.explode("topic").alias("term"))
        .select(_bucket("term"))
        .distinct()
    )
    bucket_ids = [bucket for (bucket,) in term_buckets.collect()]
    statements = _extract_statements(reports).withColumn(
        "terms", F.filter("terms", lambda term: _bucket(term).isin(bucket_ids))
    )
    statements = materialize(statements, "statements").filter(F.size("terms") > 0)

    questions = materialize(_with_term_weights(questions, statements), "weighed-topics")
    request_keys = ["named", "weights", "latest"]
    evidence = _match_statements(
        questions.select(*request_keys).distinct(), statements, min_overlap
    )
    report_keys = [*request_keys, "file_path", *ENTITY_COLUMNS, "report_date"]
    statement = F.struct("element", "position", "text", "page", "section")
    passages = evidence.groupBy(*report_keys, "overlap", "in_table").agg(
        F.sort_array(F.collect_list(statement)).alias("said")
    )
    quotes = passages.groupBy(*report_keys).agg(
        F.max(F.struct("overlap", "in_table", "said")).alias("best")
    )
    citation_exprs = [
        "said.text AS evidence",
        "said[0].page AS page",
        "said[0].section AS section",
    ]
    quotes = quotes.select("*", "best.*").selectExpr("*", *citation_exprs)
    quotes = quotes.withColumn(
        "answer",
        F.concat_ws(" ", _format_report_subject(), F.lit("states:"), "evidence"),
    )
    rank_by = [F.when(F.col("latest"), F.col("report_date")), "overlap", "in_table"]
    return lookup_join(
        questions,
        _select_best_report(quotes, request_keys, rank_by, output_columns),
        request_keys,
        "inner",
    ).drop(*request_keys)


def _with_term_weights(questions: DataFrame, statements: DataFrame) -> DataFrame:
    """Replace ``topic`` with ``weights``: each relevant ``term`` and its IDF ``weight``, most frequent first."""
    idf = F.log1p(statements.count() / F.count("*")).alias("weight")
    postings = statements.select(F.explode("terms").alias("term"), "in_table")
    term_stats = postings.groupBy("term").agg(idf, F.max("in_table").alias("is_fact"))

    # If a question mentions equipment and has a term found in a table, terms found only in prose are irrelevant.
    questions = questions.withColumn("has_name", F.size("named") > 0)
    topic_keys = ["topic", "has_name"]
    query_terms = (
        questions.select(*topic_keys)
        .distinct()
        .withColumn("term", F.explode("topic"))
        .join(term_stats, "term")
    )
    query_terms = query_terms.withColumn(
        "asks_fact", F.max("is_fact").over(Window.partitionBy(*topic_keys))
    )
    relevant_terms = query_terms.filter(
        "is_fact OR NOT (asks_fact AND has_name)"
    ).groupBy(*topic_keys)
    weights = relevant_terms.agg(
        F.sort_array(F.collect_list(F.struct("weight", "term"))).alias("weights")
    )
    return lookup_join(questions, weights, topic_keys, "inner").drop(*topic_keys)


def _match_statements(
    requests: DataFrame, statements: DataFrame, min_overlap: float
) -> DataFrame:
    """Join each request to the statements that match its entities and enough of its terms, adding ``overlap``.

    Each pair is kept once, on its rarest shared term. Prefix filtering excludes common terms from the join: a term
    cannot be the rarest shared one if it and all more frequent terms together fall short of ``min_overlap``.
    """

    def sum_weights(terms: Column | str) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["weight"])

    def compute_overlap(terms: Column | str) -> Column:
        return F.round(sum_weights(terms) / sum_weights("weights"), 6)

    join_terms = requests.select(
        "*", F.posexplode("weights.term").alias("rarity", "term")
    )
    join_terms = join_terms.filter(
        compute_overlap(F.slice("weights", 1, F.col("rarity") + 1)) >= min_overlap
    ).drop("rarity")
    candidates = selected_rows(
        materialize(join_terms, "leads"),
        statements.withColumn("term", F.explode("terms")),
        ENTITY_COLUMNS,
        on=["term"],
    )
    candidates = with_column_evaluated_once(
        candidates,
        "shared",
        F.filter(
            "weights", lambda query_term: F.array_contains("terms", query_term["term"])
        ),
    )
    scored = candidates.filter(
        F.try_element_at("shared.term", F.lit(-1)) == F.col("term")
    )
    scored = scored.filter("size(named) > 0 OR size(shared) > 1").withColumn(
        "overlap", compute_overlap("shared")
    )
    return scored.filter(F.col("overlap") >= min_overlap)


def _extract_statements(reports: DataFrame) -> DataFrame:
    """Extract one statement per sentence or table row (as header-value pairs), with its location and ``terms``."""

    def build_statement(text: Column, in_table: bool, failure: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.lit(in_table).alias("in_table"),
            failure.alias("failure"),
        )

    def row_to_statement(
        _table: Column, _row: Column, headers: Column, cells: Column
    ) -> Column:
        labeled_cells = F.zip_with(
            headers,
            cells,
            lambda header, cell: F.when(cell != "", F.concat_ws(": ", header, cell)),
        )
        test_name, result = (
            lookup_by_name(headers, cells, TEST_HEADERS[column])
            for column in ("test_name", "result")
        )
        failure = F.when(test_name.isNotNull(), report_tables.has_failed(result))
        return build_statement(
            F.concat(F.array_join(labeled_cells, "; "), F.lit(".")), True, failure
        )

    def element_to_statements(element: Column) -> Column:
        sentences = F.split(element["content"], r"(?<=[.!?]) (?=\p{Lu})")
        prose = F.transform(
            sentences,
            lambda text: build_statement(text, False, F.lit(None).cast("boolean")),
        )
        rows = report_tables.map_body_rows(
            row_to_statement, tables=F.array(element["content"])
        )
        return F.when(element["type"] == "table", rows).when(
            element["type"] == "text", prose
        )

    # If all of a report's tests passed, append a statement saying so to its first test table.
    outcomes = "transform(listed, said -> array_max(said.failure))"
    all_passed_statement = F.when(
        F.col("element") == F.col("all_passed_in"),
        build_statement(F.lit(NO_FAILED_TESTS_MESSAGE), True, F.lit(True)),
    )
    terms = F.array_append(
        _stems(F.concat_ws(" ", "text", "section")),
        F.when(F.col("failure"), FAILURE_TERM),
    )
    return (
        with_column_evaluated_once(
            reports, "listed", F.transform("elements", element_to_statements)
        )
        .selectExpr(
            "*",
            f"IF(array_max({outcomes}), NULL, array_position({outcomes}, false) - 1) AS all_passed_in",
        )
        .selectExpr("*", "posexplode(arrays_zip(elements, listed)) AS (element, part)")
        .select(
            "*",
            F.posexplode(
                F.array_compact(F.array_append("part.listed", all_passed_statement))
            ).alias("position", "one"),
        )
        .select(
            "file_path",
            *ENTITY_COLUMNS,
            "report_date",
            "element",
            "position",
            "one.*",
            "part.elements.*",
        )
        .drop("type", "content", "description")
        .withColumn("terms", F.sort_array(F.array_compact(terms)))
    )


def _select_best_report(
    answers: DataFrame, keys: list[str], rank_by: list, output_columns: list[str]
) -> DataFrame:
    best = F.max(
        F.struct(
            *rank_by,
            "certification_id",
            "file_path",
            F.struct(*output_columns).alias("shown"),
        )
    )
    best_reports = answers.groupBy(*keys).agg(
        best["shown"].alias("shown"), F.count("*").alias("matching_reports")
    )
    return best_reports.select(*keys, "shown.*", "matching_reports")


def _topic_terms() -> Column:
    """Extract a question's search terms, excluding entity mentions and stop words."""
    stop_word_pattern = "|".join(
        [
            *wording.FUNCTION_WORDS,
            "reports?",
            "model",
            "unit",
            "certified as",
            "states?",
            r"certif\w+\z",
        ]
    )
    text = F.regexp_replace(
        "skeleton", rf"<\w+>|{wording.LATEST}|\b(?:{stop_word_pattern})\b", ""
    )
    for word, replacement in wording.SYNONYMS.items():
        text = F.regexp_replace(text, rf"\b{word}s?\b", replacement)
    is_about_failures = F.col("skeleton").rlike(wording.FINDINGS["failed_tests"])
    return (
        F.when(is_about_failures, F.array(F.lit(FAILURE_TERM)))
        .otherwise(F.sort_array(_stems(text)))
        .alias("topic")
    )


def _stems(text: Column) -> Column:
    """Return the distinct word stems in ``text``, stripping plural endings and truncating to ``STEM_LENGTH``."""
    singular = F.regexp_replace(text, r"(?i)s(?<=\p{L}{4})\b", "")
    return F.array_distinct(
        words(F.regexp_replace(singular, rf"(\p{{L}}{{{STEM_LENGTH}}})\p{{L}}+", "$1"))
    )


def _bucket(term: Column | str) -> Column:
    return F.pmod(F.hash(term), TERM_BUCKETS)


def _format_report_subject() -> Column:
    location_parts = [
        F.concat(F.lit(f"{name} "), F.col(name).cast("string"))
        for name in ("page", "section")
    ]
    return F.format_string(
        "The report on the %s (%s)",
        F.concat_ws(" ", *PRODUCT_LINE_KEY),
        F.concat_ws(", ", format_citation(), *location_parts),
    )
