"""Tests for parsing, extraction and report tables. All documents and responses, valid or malformed, are synthetic."""

import html
import io
import json
import zipfile
from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetfolio.functions import markup
from fleetfolio.functions.models import python_text_model
from fleetfolio.operators.documents import catalog, extraction, report_tables
from fleetfolio.operators.documents.contents import extract_document_contents
from fleetfolio.operators.documents.field_sets import (
    CERTIFICATE_FIELD_SET,
    COMPONENT_FIELD_SET,
)
from fleetfolio.operators.documents.figures import figure_descriptions
from fleetfolio.operators.documents.free_text import (
    extract_fields_with_corpus,
    extract_fields_with_model,
)
from fleetfolio.operators.documents.parsing import (
    LayoutParser,
    decode_parse_trees,
    explode_elements,
    get_failed_files,
    parse_files,
)
from fleetfolio.operators.documents.recovery import RecoveringParser, recover_elements
from fleetfolio.operators.search.chunking import chunk_documents
from fleetfolio.queries.inputs import read_landed_reports
from fleetfolio.queries.reports import landed
from tests.support import (
    assert_same_rows,
    make_cover_table,
    make_files_df,
    make_html_table,
    collect_as_dict,
    make_html_page,
    collect_records,
    reports,
    table,
)


def make_texts_df(spark, **documents):
    return spark.createDataFrame(
        list(documents.items()), "file_path string, document_text string"
    )


def make_table_contents_df(spark, **documents):
    return spark.createDataFrame(
        list(documents.items()), "file_path string, table_contents array<string>"
    )


def test_parses_elements_in_order_with_page_numbers_and_normalized_text(spark):
    source = (
        '\ufeff<html><script>"<p>no</p>"</script><style>p{}</style><p>before</p><!-- <section><p>no</p> -->'
        '<SECTION id="1"><H1 title="a>b"> A\t&amp;\n <b>B</b>\xa0</H1><pre>no</pre><p></p></section><section></section>'
        "<section><TABLE><tr><td> &lt; </td></tr></TABLE><figure><img src=x> </figure>"
        "<figure><figcaption>1 < 2 &lt;b&gt;</figcaption></figure><h2>End</h2></section></html> \n"
    )
    result = explode_elements(
        parse_files(make_files_df(spark, {"a.pdf": source}))
    ).orderBy("element_index")
    assert [tuple(row)[3:] for row in result.collect()] == [
        ("text", 0, "before", None),
        ("title", 1, "A & B\xa0", None),
        ("text", 1, "", None),
        ("table", 3, "<TABLE><tr><td> &lt; </td></tr></TABLE>", None),
        ("figure", 3, None, None),
        ("figure", 3, None, "1 < 2 <b>"),
        ("section_header", 3, "End", None),
    ]


def test_unreadable_files_are_flagged_and_valid_empty_files_yield_no_rows(spark):
    contents = {
        "binary": b"\xff</html>",
        "empty": b"",
        "cut": "<html><p>x</p>",
        "bare": "<html></html>",
    }
    parsed = parse_files(make_files_df(spark, contents))
    assert collect_as_dict(explode_elements(parsed), "file_path", "element_index") == {
        "binary": -1,
        "empty": -1,
        "cut": -1,
    }
    assert (
        collect_as_dict(get_failed_files(parsed), "file_path", "reason")["binary"]
        == "invalid_utf8"
    )


def test_document_stages_tolerate_malformed_html(spark):
    tags = [
        f"<{slash}{name}>"
        for name in "section h1 h2 p table tr td th figure script".split()
        for slash in ("", "/")
    ]
    fragments = [
        *tags,
        "<table><tr><td>",
        "</tr></table>",
        "<td>",
        "<",
        ">",
        "<!--",
        "-->",
        '<p a="',
        "&",
        "&#x;",
        "Weight",
        "🔧",
    ]
    rng = Random(0)
    fuzzed_pages = {
        str(i): make_html_page(*rng.choices(fragments, k=rng.randrange(40)))
        for i in range(3000)
    }
    documents = report_tables.with_test_summary(
        report_tables.with_report_date(reports(spark, fuzzed_pages))
    )
    assert len(documents.collect()) == len(fuzzed_pages)
    for stage in (report_tables.cells, chunk_documents, figure_descriptions):
        assert stage(documents).collect()


def test_parses_unclosed_paragraphs_in_single_pass(spark):
    parsed = parse_files(
        make_files_df(spark, {"a": make_html_page("<p>open <a <b " * 100_000, "</p>")})
    )
    assert explode_elements(parsed).filter("content = 'open <a <b'").count() == 100_000


def test_decodes_parse_tree_from_variant_column(spark):
    df = spark.sql(
        """SELECT parse_json('{"document": {"elements": [{"content": "x"}]}}') AS parsed_doc"""
    )
    assert (
        extract_document_contents(decode_parse_trees(df)).first().document_text == "x"
    )


def test_parser_options(spark):
    parser = LayoutParser({"h3": "title", "figure": "figure"}, describe_figures=False)
    parsed = parse_files(
        make_files_df(
            spark, {"a": make_html_page("<h3>T</h3><p>x</p><figure>F</figure>")}
        ),
        parser,
    )
    assert [tuple(row)[3:] for row in explode_elements(parsed).collect()] == [
        ("title", 1, "T", None),
        ("figure", 1, None, None),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cc", "Cs"])
            | st.sampled_from("&<>;#amp'")
        ),
        min_size=30,
    )
)
def test_html_entities_round_trip(spark, originals):
    escaped = [
        (text, html.escape(text).encode("ascii", "xmlcharrefreplace").decode())
        for text in originals
    ]
    df = spark.createDataFrame(escaped, "text string, escaped string")
    assert (
        df.filter(markup.decode_entities(F.col("escaped")) != F.col("text")).collect()
        == []
    )


def test_decode_entities_edge_cases(spark):
    source = F.lit(
        "&amp;lt; AT&T &nope; &#; &#x1F527; &#0; &#xD800; &#9999999; &Omega;&apos;"
    )
    [decoded] = spark.range(1).select(markup.decode_entities(source)).first()
    assert decoded == "&lt; AT&T &nope; &#; 🔧 � � � Ω'"


def test_parse_tree_is_valid_only_with_missing_or_null_error_status(spark):
    documents = {
        "absent": "{}",
        "null": '{"error_status": null, "document": {"pages": [], "elements": []}}',
        "list": '{"error_status": [{"error_message": "torn", "page": 2}]}',
        "empty list": '{"error_status": []}',
        "text": '{"error_status": "[]"}',
        "trailing": "{} x",
        "array": "[{}]",
        "nothing": None,
    }
    rows = [{"file_path": path, "parsed_doc": text} for path, text in documents.items()]
    trees = decode_parse_trees(table(spark, "parsed_reports", rows))
    assert {row[0]: row[1:] for row in get_failed_files(trees).collect()} == {
        "list": ("error_status", "torn"),
        "empty list": ("error_status", None),
        "text": ("error_status", "[]"),
        **dict.fromkeys(["trailing", "array", "nothing"], ("invalid_json", None)),
    }
    contents = extract_document_contents(trees).select(
        "file_path", "document_text", "num_pages", "num_tables", "table_contents"
    )
    assert sorted(map(tuple, contents.collect())) == [
        ("absent", "", None, None, None),
        ("null", "", 0, 0, []),
    ]


def test_decode_responses_requires_strict_json_but_tolerates_invalid_fields(spark):
    malformed = [
        None,
        "",
        "null",
        "3",
        '"x"',
        "[{}]",
        "{}{}",
        "{},{}",
        "{} Done.",
        "{}]}",
        "```json\n{}\n```",
    ]
    malformed += [
        '{"model_number": "M"',
        "{'model_number': 'M'}",
        '{"weight_kg": NaN}',
        '{"x": tru, "weight_kg": 1}',
    ]
    malformed += [
        '{"model_number":"M"}],"x":[',
        '{"model_number":"M"}],"values":[{}',
        '{}],"closed":true}',
    ]
    expected = {
        '{"model_number": "M", "weight_kg": {"a": 1, "a": 2}}': (False, "M", None),
        '{"operating_temp_min_c": [{"a": 1, "a": 2}], "weight_kg": 2}': (
            False,
            None,
            2.0,
        ),
        ' \n{"model_number": " M ", "weight_kg": 3, "extra": {"a": [1]}} ': (
            False,
            " M ",
            3.0,
        ),
        '{"model_number": ["a", 1], "weight_kg": "3.5"}': (False, '["a",1]', None),
        '{"Model_number": "M", "weight_kg": true}': (False, None, None),
        '{"model_number": "A", "model_number": "B", "weight_kg": 1, "weight_kg": -2.5e1}': (
            False,
            "B",
            -25.0,
        ),
        '{"model_number": "", "weight_kg": "3 kg"}': (False, "", None),
        **dict.fromkeys(malformed, (True, None, None)),
    }
    responses = table(
        spark,
        "extraction_replies",
        [{"file_path": response, "reply": response} for response in expected],
    )
    decoded = extraction.decode_responses(responses).select(
        "file_path", "malformed", "model_number", "weight_kg"
    )
    assert {row[0]: row[1:] for row in decoded.collect()} == expected


def test_label_extraction_rules(spark):
    text = make_html_table(
        ["Model Number", "three", "cells"],
        ["MODEL <b>NUMBER</b>", " M&amp;1 "],
        ["Model Number", "later"],
        ["Manufacturer", ""],
        ["Manufacturer", "later"],
        ["Weight", "12 lb"],
        ["Operating Temp Range", "-25&deg;C to 70.5°C"],
    )
    [row] = collect_records(
        extraction.with_extracted_fields(make_texts_df(spark, a=text)).select(
            *CERTIFICATE_FIELD_SET.names
        )
    )
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    assert non_null_fields == {
        "model_number": "M&1",
        "operating_temp_min_c": -25.0,
        "operating_temp_max_c": 70.5,
    }


def test_table_row_crossing_prompt_limit_is_ignored_unless_limit_is_disabled(spark):
    row = "<tr><td>Weight</td><td>5 kg</td></tr>"
    documents = make_texts_df(
        spark,
        inside="🔧" * (8000 - len(row)) + row,
        across="🔧" * (8001 - len(row)) + row,
    )
    assert collect_as_dict(
        extraction.with_extracted_fields(documents), "file_path", "weight_kg"
    ) == {"inside": 5, "across": None}
    untruncated = extraction.with_extracted_fields(
        documents, extractor=extraction.LabelExtractor(limit=None)
    )
    assert collect_as_dict(untruncated, "file_path", "weight_kg") == {
        "inside": 5,
        "across": 5,
    }


def test_prompts_list_all_fields_and_end_with_excerpt(spark):
    documents = {"empty": "", "full": "🔧" * 8000, "long": "é" * 8001}
    prompts = collect_records(
        extraction.build_document_prompts(
            make_texts_df(spark, **documents),
            CERTIFICATE_FIELD_SET,
            COMPONENT_FIELD_SET,
        )
    )
    assert len(prompts) == 6
    for row in prompts:
        field_set = {
            "certificate": CERTIFICATE_FIELD_SET,
            "component": COMPONENT_FIELD_SET,
        }[row["field_set"]]
        assert row["excerpt"] == documents[row["file_path"]][:8000]
        assert row["truncated"] == (row["file_path"] == "long")
        assert (
            row["prompt"] == extraction.build_prompt_prefix(field_set) + row["excerpt"]
        )
        examples = [example for field in field_set.fields for example in field.examples]
        assert all(
            word in row["prompt"]
            for word in ["JSON", "null", *field_set.names, *examples]
        )


def test_offline_responses_match_label_extraction(spark, small_data):
    responses = landed.batch_model_inference(spark, small_data)
    assert all(
        list(json.loads(row["reply"])) == CERTIFICATE_FIELD_SET.names
        for row in collect_records(responses)
    )
    assert responses.agg(F.max("excerpt_length")).first()[0] == 8000
    expected = extraction.with_extracted_fields(
        read_landed_reports(spark, small_data)
    ).select("file_path", *CERTIFICATE_FIELD_SET.names)
    assert_same_rows(extraction.decode_responses(responses).drop("malformed"), expected)


def test_python_model_receives_one_prompt_per_non_null_text(spark):
    prompt_count = spark.sparkContext.accumulator(0)

    def echo_last_char(prompts):
        prompt_count.add(len(prompts))
        return [
            json.dumps({"model_number": text[-1], "weight_kg": 1}) for text in prompts
        ]

    extractor = extraction.ModelExtractor(
        python_text_model(lambda: echo_last_char, batch_size=2)
    )
    result = extraction.with_extracted_fields(
        make_texts_df(spark, a="x", b=None, c="y", d="z").coalesce(1),
        extractor=extractor,
    )
    assert collect_as_dict(
        result.filter("weight_kg > 0"), "file_path", "model_number"
    ) == {"a": "x", "c": "y", "d": "z"}
    assert prompt_count.value == 3


def test_cell_extraction_handles_ragged_rows_and_missing_tables(spark):
    documents = make_table_contents_df(
        spark,
        a=[None, "", make_html_table(["A", "B"], ["1"], [], ["", " 2 ", "3"])],
        b=None,
        c=[],
    )
    assert sorted(
        tuple(row)[1:] for row in report_tables.cells(documents).collect()
    ) == [
        (2, 0, 0, "A", "1"),
        (2, 2, 0, "A", ""),
        (2, 2, 1, "B", "2"),
        (2, 2, 2, None, "3"),
    ]


def test_summary_counts_only_exact_pass_values_as_passed(spark):
    first_table = make_html_table(
        ["Test Name", "Result", "Result"],
        ["Heat", "PASS", "FAIL"],
        ["b", "Pass"],
        ["B"],
    )
    second_table = make_html_table(["Result", "Test Name"], ["N/A", "b"], ["FAIL"])
    summaries = report_tables.with_test_summary(
        make_table_contents_df(
            spark, a=[first_table, second_table], b=[make_html_table(["Test Name"])]
        )
    )
    result = (
        summaries.orderBy("file_path")
        .select(*report_tables.TEST_SUMMARY_COLUMNS)
        .collect()
    )
    assert list(map(tuple, result)) == [(4, 1, 3, 25.0, ["B", "b", "b"]), (None,) * 5]


def test_report_dates_must_be_valid_iso_dates(spark):
    invalid = [
        "2025-02-30",
        "03/04/2025",
        "",
        "0000-01-01",
        "2025-1-1",
        "2025-01-01T00",
        "２０２５-01-01",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(invalid),
    }
    documents = {
        text: [
            make_cover_table({"REPORT DATE": text}),
            make_cover_table({"Report Date": "2000-01-01"}),
        ]
        for text in expected
    }
    result = report_tables.with_report_date(make_table_contents_df(spark, **documents))
    assert collect_as_dict(result, "report_date_text", "report_date") == expected


def test_parses_standards_from_json_arrays_or_comma_separated_strings(spark):
    raw_standards = ['["A, 1", " B ", ""]', " B,, C ,B", '["D", 1]', "[]"]
    rows = [(None, "M", f"C{i}", text) for i, text in enumerate(raw_standards)]
    schema = "manufacturer string, model_number string, certification_id string, compliance_standards string"
    result = catalog.compliance_standards(spark.createDataFrame(rows, schema))
    assert collect_as_dict(result, "standard", "reports") == {
        "A, 1": 1,
        "B": 2,
        "C": 1,
        '["D"': 1,
        "1]": 1,
    }


def test_extracts_letter_fields_using_patterns_from_other_reports(spark):
    cover_fields = {
        "Manufacturer": "Acme Machine Co.",
        "Model Number": "PX-100",
        "Weight": "5.5 kg",
        "IP Rating": "IP20",
    }
    letter = "<p>Dear all, the PX-77 (made by us) has 12.25 kg. Regards, Acme Machine Co.</p>"
    documents = reports(
        spark,
        {
            "form": make_html_page(
                f"<p>{'x' * 9000} PX-1</p>", make_cover_table(cover_fields)
            ),
            "letter": make_html_page(letter),
        },
    )
    result = (
        extract_fields_with_corpus(documents)
        .orderBy("file_path")
        .select("manufacturer", "model_number", "weight_kg", "ip_rating")
    )
    assert list(map(tuple, result.collect())) == [
        ("Acme Machine Co.", "PX-100", 5.5, "IP20"),
        ("Acme Machine Co.", "PX-77", 12.25, None),
    ]


def test_free_text_extraction_recovers_fields_when_cover_is_masked(spark, large_data):
    documents = read_landed_reports(spark, large_data)
    is_masked = F.crc32("file_path") % 10 == 0
    extracted = extract_fields_with_corpus(
        documents.withColumn(
            "document_text", F.when(~is_masked, F.col("document_text"))
        )
    )
    ground_truth = extraction.with_extracted_fields(documents.filter(is_masked)).select(
        "file_path", F.struct(*CERTIFICATE_FIELD_SET.names).alias("truth")
    )
    joined_rows = collect_records(extracted.join(ground_truth, "file_path"))
    for name in CERTIFICATE_FIELD_SET.names[:11]:
        labeled_rows = [row for row in joined_rows if row["truth"][name] is not None]
        assert (
            sum(row[name] == row["truth"][name] for row in labeled_rows)
            >= 0.9 * len(labeled_rows)
            > 100
        ), name


def test_model_extraction_covers_all_windows_of_long_text(spark):
    def detect_ip_rating(prompts):
        return [
            json.dumps(
                {
                    "ip_rating": next(
                        (rating for rating in ("IP1", "IP2") if rating in text), None
                    )
                }
            )
            for text in prompts
        ]

    documents = make_texts_df(
        spark, long=f"{'x' * 20_000} IP2 {'x' * 20_000} IP1", empty=""
    )
    result = extract_fields_with_model(
        documents, python_text_model(lambda: detect_ip_rating)
    )
    assert collect_as_dict(result, "file_path", "ip_rating") == {
        "long": "IP2",
        "empty": None,
    }


def test_figure_descriptions_include_context(spark):
    first_page = make_html_page(
        "<h1>Report 7</h1><figure></figure>",
        make_cover_table({"Equipment Type": "Pump"}),
        "<h2>Seals</h2>",
    )
    documents = reports(
        spark,
        {
            "a": first_page.replace(
                "</html>", make_html_page("<figure>Figure 2. Cutaway.</figure>")
            )
        },
    )
    assert collect_as_dict(
        figure_descriptions(documents), "figure_index", "description"
    ) == {
        0: "Drawing without a caption. It shows the Pump. It is on page 1. Report: Report 7.",
        1: "Cutaway. It shows the Pump. It is on page 2. Section: Seals. Report: Report 7.",
    }
    assert (
        "CUTAWAY"
        in collect_as_dict(
            figure_descriptions(documents, F.upper), "figure_index", "description"
        )[1]
    )


def make_docx_bytes():
    body = (
        '<w:p><w:pPr><w:pStyle w:val="Title"/></w:pPr><w:r><w:t>A &amp; </w:t></w:r><w:r><w:t>B</w:t></w:r></w:p>'
        '<w:p><w:r><w:br w:type="page"/></w:r></w:p>'
        "<w:tbl><w:tr><w:tc><w:p><w:r><w:t>Weight</w:t></w:r></w:p></w:tc></w:tr></w:tbl>"
    )
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "word/document.xml",
            f'<w:document xmlns:w="{namespace}"><w:body>{body}</w:body></w:document>',
        )
    return buffer.getvalue()


def test_recovery_detects_format_from_content_and_isolates_failures(spark):
    contents = {
        "word.pdf": make_docx_bytes(),
        "torn.docx": make_docx_bytes()[:40],
        "cut.pdf": b"<html><section><p>kept \xff</p><p>lo",
        "scan.pdf": b"\x89PNG....",
        "empty.pdf": b"",
    }
    result = recover_elements(make_files_df(spark, contents)).orderBy(
        "file_path", "element_index"
    )
    assert list(
        map(tuple, result.select("format", "reason", "page", "content").collect())
    ) == [
        ("cut_off_html", None, 1, "kept �"),
        ("empty", "no_layout", None, None),
        ("image", "no_decoder", None, None),
        ("docx", "decoder_failed", None, None),
        ("docx", None, 1, "A & B"),
        ("docx", None, 2, "<table><tr><td>Weight</td></tr></table>"),
    ]


@pytest.mark.parametrize(
    ("name", "content"), [("image", b"\x89PNG...."), ("pdf", b"%PDF-1.5")]
)
def test_custom_ocr_engine_is_called_once_per_scanned_file(spark, name, content):
    call_count = spark.sparkContext.accumulator(0)

    def fake_ocr(data):
        call_count.add(1)
        return f"<section><p>{len(data)} bytes</p></section>"

    files = make_files_df(
        spark, {"scan": content, "text": make_html_page("<p>plain</p>")}
    )
    result = recover_elements(files, parser=RecoveringParser({name: fake_ocr}))
    assert collect_as_dict(result, "file_path", "content") == {
        "scan": "8 bytes",
        "text": "plain",
    }
    assert call_count.value == 1


def test_comments_and_scripts_are_preserved_in_tables_but_ignored_by_extraction(spark):
    hidden_markup = "<!-- <tr><td>Weight</td><td>1 kg</td></tr> --><script>'<tr><td>x</td></tr>'</script>"
    source = make_cover_table(
        {"Weight": "5<!-- 0 --> kg", "Note": "1 &ohm; &leq; 2 &check;"}
    ).replace("</tr>", f"</tr>{hidden_markup}", 1)
    document = reports(spark, {"a": make_html_page(source)})
    assert tuple(document.select("table_contents", "weight_kg").first()) == (
        [source],
        5,
    )
    assert [row.value for row in report_tables.cells(document).collect()] == [
        "Weight",
        "5 kg",
        "Note",
        "1 Ω ≤ 2 ✓",
    ]


def test_extracts_letter_fields_using_surrounding_context(spark):
    long_name = "The Very Old and Honourable Pump Works of Leeds, Ltd."
    cases = [
        ("Issued to Bsil Électrique for the pump.", "manufacturer", "Bsil Électrique"),
        (f"Regards, {long_name}", "manufacturer", long_name),
        ("We thank eDrive Systems for the sample.", "manufacturer", "eDrive Systems"),
        (
            "For the distributor eDrive Systems, we saw a pump made by Nova Co.",
            "manufacturer",
            "Nova Co.",
        ),
        (
            "It meets QSB 4410, NVX 88A and TVK Part 9, but not PLN 14.",
            "compliance_standards",
            "QSB 4410, NVX 88A, TVK Part 9",
        ),
        (
            "It may be stored at -50°C to 95°C, but works from minus 15 to 60 degrees.",
            "operating_temp_min_c",
            -15.0,
        ),
        (
            "The air must be no warmer than 40 °C and no colder than -30 °C.",
            "operating_temp_max_c",
            40.0,
        ),
        (
            "It did not PASS all tests so our verdict is CONDITIONAL.",
            "certification_status",
            "CONDITIONAL",
        ),
        (
            "Certificate KA-2021-111 is superseded by this one, KA-2024-222.",
            "certification_id",
            "KA-2024-222",
        ),
        (
            "Packed it comes to 39.8 kg; the unit alone is 15.8 kilograms.",
            "weight_kg",
            15.8,
        ),
        ("IP65 was applied for.", "ip_rating", None),
    ]
    letters = {text: make_html_page(f"<p>{text}</p>") for text, _, _ in cases}
    forms = {
        name: make_html_page(make_cover_table({"Manufacturer": name}))
        for name in (long_name, "eDrive Systems")
    }
    rows_by_path = {
        row["file_path"]: row
        for row in collect_records(
            extract_fields_with_corpus(reports(spark, letters | forms))
        )
    }
    assert [(text, name, rows_by_path[text][name]) for text, name, _ in cases] == cases


def test_extracted_manufacturer_matches_recipient_in_all_sample_letters(
    spark, large_data
):
    letters = read_landed_reports(spark, large_data).filter("num_tables = 0")
    recipients = letters.select(
        "file_path",
        F.regexp_extract("document_text", "Issued to (.*?) for ", 1).alias("named"),
    )
    joined_rows = collect_records(
        landed.free_text_field_extraction(spark, large_data).join(
            recipients, "file_path"
        )
    )
    assert len(joined_rows) > 40
    assert [row["manufacturer"] for row in joined_rows] == [
        row["named"] for row in joined_rows
    ]
