"""Tests for natural-language question answering. All inline reports and questions are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetfolio.operators.assistant import mentions, report_questions
from fleetfolio.operators.assistant.fleet_questions import (
    answer_metric_questions,
    answer_hybrid_questions,
)
from fleetfolio.operators.assistant.report_questions import (
    NO_CONDITIONAL_REPORTS_MESSAGE,
    explain_conditional_certifications,
    extract_answers,
)
from fleetfolio.operators.fleet.measures import EQUIPMENT_METRICS
from fleetfolio.operators.fleet.names import normalize_name
from fleetfolio.operators.search.answers import NO_ANSWER_MESSAGE
from fleetfolio.queries.inputs import read_archived_reports, build_fleet_views
from tests.support import (
    make_cover_table,
    make_html_table,
    collect_as_dict,
    collect_records,
    reports,
    run_reference_sql,
    table,
)


def make_report_html(
    report_number, manufacturer, equipment_type, status, report_date, threshold, result
):
    cover_fields = {
        "Manufacturer": manufacturer,
        "Equipment Type": equipment_type,
        "Certification ID": f"C-{report_number}",
        "Weight": f"{report_number}.5 kg",
    }
    cover_fields |= {
        "Model Number": f"PX-{report_number}0",
        "Certification Status": status,
        "Report Date": report_date,
    }
    cover_fields |= {"Compliance Standards": f"PLN {report_number}"}
    tolerances_html = make_html_table(
        ["Feature", "Tolerance Type", "Value"],
        ["Mounting Surface", "Flatness", f"±0.{report_number} mm"],
    )
    test_rows = [["Salt Fog", "20 h", threshold, result], ["Heat", "80", "90", "PASS"]]
    tests_html = make_html_table(
        ["Test Name", "Measured Value", "Threshold", "Result"], *test_rows
    )
    second_page = f"<h2>Tolerances</h2>{tolerances_html}<h2>Tests</h2>{tests_html}<p>Our team was glad to help.</p>"
    return f"<html><section>{make_cover_table(cover_fields)}</section><section>{second_page}</section></html>"


@pytest.fixture(scope="module")
def certificates(spark):
    html_by_path = {
        "old": make_report_html(
            1, "Acme Electric", "Pump", "CONDITIONAL", "2025-03-01", "24 h", "FAIL"
        ),
        "new": make_report_html(
            2, "Acme Electric", "Pump", "CONDITIONAL", "2025-01-01", "&gt; 48 h", "FAIL"
        ),
        "rival": make_report_html(
            3, "Bolt", "Pump", "PASS", "2024-01-01", "12 h", "PASS"
        ),
        "fan": make_report_html(
            4, "Bolt", "Fan", "CONDITIONAL", "someday", "6 h", "PASS"
        ),
    }
    return reports(spark, html_by_path)


def make_questions_df(spark, questions):
    return table(
        spark,
        "assistant_questions",
        [
            {"question_id": i, "question": question}
            for i, question in enumerate(questions)
        ],
    )


def test_answers_cite_matching_report_or_return_no_answer_message(spark, certificates):
    failure_citation = "(C-2, model PX-20, page 2, section Tests) states: Test Name: Salt Fog; Measured Value: 20 h; Threshold: > 48 h"
    expected = {
        "Which tests did the Acme Electric pump fail?": [failure_citation],
        "Morning, team! Kindly help: which tests did the ACME ELECTRIC pump fail? Cheers": [
            failure_citation
        ],
        "Which tests did the Bolt pump fail?": ["C-3", "No test is recorded as failed"],
        "What is the salt fog threshold?": ["C-4", "Threshold: 6 h"],
        "Please, what are the GD&T tolerances for the mounting surfaces on model PX-10?": [
            "section Tolerances",
            "±0.1 mm",
        ],
        "Could the team help me find how heavy a Bolt fan is?": ["4.5 kg"],
        "What compliance standards does PX-30 need to meet?": ["PLN 3"],
        "Summarize the test results from the most recent pump certification": [
            "C-1",
            "Salt Fog",
            "Heat",
        ],
        "Why does the Acme Eletric pump have a conditional certification?": [
            "C-2",
            "Salt Fog",
            "2025-04-01",
        ],
        **dict.fromkeys(
            [
                "How heavy is the Acme Electric fan?",
                "How heavy is the Zenith Works pump?",
            ],
            [NO_ANSWER_MESSAGE],
        ),
        **dict.fromkeys(
            ["How heavy is the Bolt PX-99?", "Count Bolt assets by equipment type"],
            [NO_ANSWER_MESSAGE],
        ),
        **dict.fromkeys(
            ["What colour is PX-10?", "Who sells pumps?", "Bolt pump", "?", None],
            [NO_ANSWER_MESSAGE],
        ),
    }
    rows_by_id = {
        row["question_id"]: row
        for row in collect_records(
            extract_answers(certificates, make_questions_df(spark, expected))
        )
    }
    answers = {
        question: rows_by_id[question_id]["answer"]
        for question_id, question in enumerate(expected)
    }
    assert not {
        question: answer
        for question, answer in answers.items()
        if not all(substring in answer for substring in expected[question])
    }
    assert (rows_by_id[0]["matching_reports"], rows_by_id[3]["matching_reports"]) == (
        2,
        4,
    )


def test_question_selections_do_not_fan_out_across_reports(spark, monkeypatch):
    selection_counts = []

    def selected_rows_spy(selections, *args, **kwargs):
        selection_counts.append(selections.count())
        return mentions.selected_rows(selections, *args, **kwargs)

    monkeypatch.setattr(report_questions, "selected_rows", selected_rows_spy)
    report_numbers = range(101, 131)
    html_by_path = {
        f"r{n}": make_report_html(
            n, "Bolt", "Pump", "PASS", "2025-01-01", "12 h", "PASS"
        )
        for n in report_numbers
    }
    questions = [
        question
        for n in report_numbers
        for question in (f"What is the flatness of PX-{n}0?", f"Is any flatness {n}?")
    ]
    actual = collect_as_dict(
        extract_answers(
            reports(spark, html_by_path), make_questions_df(spark, questions)
        ),
        "question_id",
        "certification_id",
    )
    assert actual == dict(enumerate(f"C-{n}" for n in report_numbers for _ in range(2)))
    assert max(selection_counts) <= 2 * len(questions)


def test_explains_every_matching_conditional_report(spark, certificates):
    questions = [
        "What caused the conditional certs for Acme Eletric?",
        "Why is c-4 conditional?",
        "Why is the Bolt pump conditional?",
        "How come Zenith Works got a conditional verdict?",
        "Why is certificate C-999 conditional?",
        "How many conditional certificates are there?",
        "Which assets are conditional, and what are they made of?",
    ]
    rows = collect_records(
        explain_conditional_certifications(
            certificates, make_questions_df(spark, questions)
        ).orderBy("question_id", "file_path")
    )
    assert [
        [
            row[column]
            for column in (
                "question_id",
                "file_path",
                "failed_tests",
                "due_date",
                "section",
            )
        ]
        for row in rows
    ] == [
        [0, "new", ["Salt Fog"], date(2025, 4, 1), "Tests"],
        [0, "old", ["Salt Fog"], date(2025, 5, 30), "Tests"],
        [1, "fan", [], None, None],
        [2, None, None, None, None],
        [3, None, None, None, None],
        [4, None, None, None, None],
    ]
    assert all(
        substring in rows[0]["explanation"]
        for substring in ("C-2", "PX-20", "20 h", "> 48 h", "90 days")
    )
    assert rows[-1]["explanation"] == NO_CONDITIONAL_REPORTS_MESSAGE


def test_metric_answers_match_metric_model_queries(spark, tiny_data):
    views = build_fleet_views(spark, tiny_data)
    manufacturer_filter = normalize_name("manufacturer") == "quorvaneindustrial"
    queries_by_question = {
        "Hi all, what did we spend on repairs for QUORVANE  industrial gear, per region?": (
            "total_maintenance_cost_usd",
            ["region"],
            manufacturer_filter,
        ),
        "Which sites have the most overdue inspections?": (
            "overdue_inspections",
            ["facility_name"],
            None,
        ),
        "Total downtime of decommissioned assets": (
            "total_downtime_hours",
            [],
            normalize_name("operational_status") == "decommissioned",
        ),
        "How many Zenith Works units do we have?": ("total_assets", [], "false"),
        "Mean purchase price of Zenith Works equipment": (
            "avg_purchase_price_usd",
            [],
            "false",
        ),
    }
    unsupported_questions = [
        "Average downtime by region",
        "Yearly energy use of the fleet",
        "How come it is conditional?",
        None,
    ]
    rows = collect_records(
        answer_metric_questions(
            make_questions_df(spark, [*queries_by_question, *unsupported_questions]),
            EQUIPMENT_METRICS,
            views,
        )
    )
    assert {row["question"] for row in rows} == set(queries_by_question)
    for question, (measure, dimensions, predicate) in queries_by_question.items():
        expected = {
            row[0] if dimensions else None: row[-1]
            for row in EQUIPMENT_METRICS.query(
                views, dimensions, [measure], predicate
            ).collect()
        }
        answer_rows = [row for row in rows if row["question"] == question]
        assert {(row["measure"], row["dimension"]) for row in answer_rows} == {
            (measure, dimensions[0] if dimensions else "total")
        }
        assert {row["dimension_value"]: row["value"] for row in answer_rows} == expected


def test_hybrid_answers_include_asset_counts_and_report_findings(spark, small_data):
    views = build_fleet_views(spark, small_data)
    questions = [
        "Which manufacturers have conditional certifications and what were the specific failures?",
        "Which Zenith Works assets do we run? Also list their materials.",
        "How many assets are overdue?",
        "Which tests did model PX-10 fail?",
    ]
    answers_df = answer_hybrid_questions(
        make_questions_df(spark, questions),
        views,
        read_archived_reports(spark, small_data),
    )
    *conditional_rows, unmatched_row = collect_records(
        answers_df.orderBy("question_id")
    )
    assert [
        unmatched_row[column]
        for column in ("question_id", "file_path", "total_assets", "findings")
    ] == [1, None, 0, []]

    conditional_assets_df = views.asset_model().filter(
        "certification_status = 'CONDITIONAL'"
    )
    expected_counts = collect_as_dict(
        conditional_assets_df.groupBy(
            F.concat("manufacturer", "equipment_type").alias("line")
        ).count(),
        "line",
        "count",
    )
    failed_tests_by_path = {
        row["file_path"]: row["failed_tests"]
        for row in run_reference_sql("test_result_summary", small_data).to_pylist()
    }
    assert {
        row["manufacturer"] + row["equipment_type"]: row["total_assets"]
        for row in conditional_rows
    } == expected_counts
    assert all(
        row["findings"] == failed_tests_by_path.get(row["file_path"], [])
        for row in conditional_rows
    )
    assert conditional_rows[0]["document_part"] == "what were the specific failures?"
