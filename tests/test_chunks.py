"""Tests for chunking, chunk quality rules and embeddings. All documents, including malformed ones, are synthetic."""

import hashlib
import json
import unicodedata
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetfolio.operators.documents.parsing import decode_parse_trees, parse_files
from fleetfolio.operators.quality import enforce_rules, build_rule_report
from fleetfolio.operators.relational import compute_change_feed
from fleetfolio.operators.search.chunking import (
    CHUNK_RULES,
    chunk_documents,
    get_current_chunks,
)
from fleetfolio.operators.search.embedding import Embedder, with_embedding
from fleetfolio.queries.search.chunks import search_chunks
from tests.support import (
    make_files_df,
    collect_as_dict,
    write_input_file,
    make_html_page,
    make_prepared_document,
    collect_records,
    table,
)

ELEMENT_STRATEGY = st.fixed_dictionaries(
    {
        "type": st.sampled_from(["title", "text", None]),
        "page": st.none() | st.integers(1, 5),
        "content": st.none() | st.text("a🔧\n ", max_size=12),
    }
)


def compute_reference_chunks(elements, size, overlap):
    content_elements = [
        element for element in elements if element["content"] is not None
    ]
    text = "\n\n".join(element["content"] for element in content_elements)
    page_by_offset = [
        page
        for element in content_elements
        for page in [element["page"]] * len(element["content"]) + [None, None]
    ]
    title = next(
        (
            f"{element['content']}\n"
            for element in content_elements
            if element["type"] == "title" and element["content"]
        ),
        "",
    )
    for start in range(0, len(text), size - overlap):
        chunk_text = text[start : start + size]
        yield chunk_text, title + chunk_text, sorted(
            set(page_by_offset[start : start + size]) - {None}
        )
        if start + size >= len(text):
            return


def compute_reference_embedding(text):
    char_groups = groupby(text, lambda char: unicodedata.category(char)[0] in "LN")
    vector = np.zeros(256)
    for token in {
        "".join(chars).lower() for is_token, chars in char_groups if is_token
    }:
        digest = hashlib.md5(token.encode()).digest()
        vector[digest[0]] += -1 if digest[1] % 2 else 1
    return vector / (np.linalg.norm(vector) or 1)


@pytest.mark.parametrize(("size", "overlap"), [(7, 2), (5, 0), (4, 3), (1, 0)])
@settings(max_examples=4, deadline=None, database=None)
@given(
    documents=st.lists(
        st.lists(ELEMENT_STRATEGY, max_size=10), min_size=20, max_size=20
    )
)
def test_chunks_match_reference_implementation(spark, size, overlap, documents):
    rows = [
        {
            "file_path": f"{i:02}",
            "parsed_doc": json.dumps({"document": {"elements": elements}}),
        }
        for i, elements in enumerate(documents)
    ]
    chunks_df = chunk_documents(
        decode_parse_trees(table(spark, "parsed_reports", rows)),
        size=size,
        overlap=overlap,
    )
    actual = sorted(chunks_df.collect())
    assert [tuple(row)[3:] for row in actual] == [
        row
        for elements in documents
        for row in compute_reference_chunks(elements, size, overlap)
    ]
    assert len({row.chunk_id for row in actual}) == len(actual)


def test_chunks_large_document_without_data_loss(spark):
    paragraphs = [f"{i} {'🔧é x' * 25}" for i in range(40_000)]
    html = make_html_page(*[f"<p>{text}</p></section><section>" for text in paragraphs])
    chunks = collect_records(
        chunk_documents(parse_files(make_files_df(spark, {"big": html})))
    )
    chunk_texts = [row["chunk_to_retrieve"] for row in chunks]
    assert chunk_texts[0] + "".join(
        chunk_text[100:] for chunk_text in chunk_texts[1:]
    ) == "\n\n".join(paragraphs)
    assert chunks[-1]["chunk_pages"][-1] == 40_000


def test_rejects_overlap_equal_to_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap"):
        chunk_documents(parse_files(make_files_df(spark, {})), size=5, overlap=5)


def test_quality_rules_count_and_drop_nulls_as_violations(spark):
    rows = [(None, "x"), ("empty", ""), ("null", None), ("blank", " "), (None, None)]
    chunks_df = spark.createDataFrame(rows, "chunk_id string, chunk_to_embed string")
    expected_violations = {
        "chunk_id_not_null": 2,
        "chunk_to_embed_not_empty": 3,
        "all": 4,
    }
    observation = Observation()
    assert [
        row.chunk_id
        for row in enforce_rules(chunks_df, CHUNK_RULES, observation).collect()
    ] == ["blank"]
    assert observation.get == expected_violations
    assert (
        collect_as_dict(build_rule_report(chunks_df, CHUNK_RULES), "rule", "failed")
        == expected_violations
    )
    assert collect_as_dict(
        build_rule_report(chunks_df, {"long": F.length("chunk_id") > 4}),
        "rule",
        "passed",
    ) == {"long": 2, "all": 2}


@pytest.mark.parametrize("position", ["first", 1.5, [1], True])
def test_non_integer_chunk_position_raises(spark, tmp_path, position):
    chunk = {"chunk_id": "c", "chunk_to_embed": "x", "chunk_position": position}
    write_input_file(
        tmp_path,
        "prepared_documents",
        [{"prepared_doc": json.dumps({"document": {"contents": [chunk]}})}],
    )
    with pytest.raises(PySparkException, match="not an integer"):
        search_chunks(spark, tmp_path, output=tmp_path / "out")


def test_current_chunks_use_only_latest_file_version(spark):
    prepared_documents = [
        make_prepared_document(
            "a",
            2,
            ("kept", "new"),
            ("twice", "first"),
            ("twice", "last"),
            ("twice", ""),
            ("shared", "of a"),
        ),
        make_prepared_document("a", 1, ("kept", "old"), ("dropped", "x")),
        make_prepared_document("b", 2, ("shared", "of b")),
        make_prepared_document("b", 2, ("shared", "of b")),
        make_prepared_document("c", 1, ("lost", "x")),
        {**make_prepared_document("c", 2), "prepared_doc": '{"document": {"cont'},
    ]
    actual = collect_as_dict(
        get_current_chunks(table(spark, "prepared_documents", prepared_documents)),
        "chunk_id",
        "chunk_to_embed",
    )
    assert actual == {"kept": "new", "twice": "last", "shared": "of b"}


def test_change_feed_is_null_safe_and_ignores_untracked_columns(spark):
    old_df = spark.createDataFrame(
        [(1, None, 0), (2, None, 0), (3, None, None)], "id int, text string, seen int"
    )
    new_df = spark.createDataFrame(
        [(1, None, 9), (2, "", 0), (4, None, None)], old_df.schema
    )
    assert collect_as_dict(
        compute_change_feed(old_df, new_df, "id", ["text"]), "id", "change_type"
    ) == {2: "update", 3: "delete", 4: "insert"}


def test_default_embedding_matches_reference_implementation(spark):
    samples = [
        "Pump, pump; PUMP valve",
        "valve_pump",
        "",
        " ?! ",
        "Größe ½ x² 点検済み 🔧 ΟΔΟΣ İz éa",
        None,
    ]
    df = spark.createDataFrame(
        [(text,) for text in samples], "chunk_to_embed string"
    ).coalesce(1)
    embeddings = collect_as_dict(with_embedding(df), "chunk_to_embed", "embedding")
    assert embeddings.pop(None) is None
    assert embeddings[samples[0]] == embeddings[samples[1]]
    for text, vector in embeddings.items():
        assert vector == pytest.approx(compute_reference_embedding(text), abs=1e-15)


def test_supports_custom_embedder(spark):
    length_embedder = Embedder(
        "length",
        2,
        lambda: lambda texts: [[len(text), 1] for text in texts],
        batch_size=2,
    )
    df = spark.createDataFrame(
        [("a",), (None,), (None,), (None,), ("abc",)], "text string"
    ).coalesce(1)
    embedded_df = with_embedding(df, "text", length_embedder)
    assert [row.embedding for row in embedded_df.collect()] == [
        [1, 1],
        None,
        None,
        None,
        [3, 1],
    ]
