import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetfolio.llm.byte_gru import PAD, ByteGRU
from fleetfolio.llm.language_id import (
    filter_by_language,
    language_spans,
    train_language_model,
    with_language,
)
from fleetfolio.llm.queries import read_corpus_table
from tests.llm.support import assert_colliding_columns_preserved, documents
from tests.support import collect_as_dict, collect_records

# Synthetic text in the style of the sample corpus.
ENGLISH_TEXT = "The thing of the erhe and with thou is thatre from the whing. "
GERMAN_TEXT = "Der schüber und die einheit mit ungkeit für das verlich zu. "


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_language_model(
        read_corpus_table(spark, small_data).filter("doc_id % 2 = 0")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(
        *(
            weights.astype(np.float64)
            for weights in ByteGRU.untrained(3, 4, rng).weights
        )
    )
    windows = np.array([[1, 2], [2, 0], [0, PAD], [1, PAD]])
    labels = np.array([2, 0])

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows != PAD]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-6, weights.shape) * (weights != 0)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_affect_predictions():
    network = ByteGRU.untrained(3, 4, np.random.default_rng(0))
    unpadded = np.array([[5], [6]])
    padded = np.array([[5], [6], [PAD], [PAD]])
    assert network.probabilities(padded)[:2] == pytest.approx(
        network.probabilities(unpadded)
    )


def test_held_out_accuracy(spark, small_data, model):
    predictions_df = with_language(
        read_corpus_table(spark, small_data).filter("doc_id % 2 = 1"), model
    )
    assert (
        predictions_df.agg(
            F.avg((predictions_df.lang == predictions_df.lang_pred).cast("int"))
        ).first()[0]
        >= 0.98
    )


def test_prediction_handles_edge_cases_and_uses_full_text(spark, model):
    long_text = ENGLISH_TEXT * 1000 + GERMAN_TEXT * 4000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (4, long_text),
        (5, ENGLISH_TEXT),
        (5, ENGLISH_TEXT),
        (None, GERMAN_TEXT),
    ]
    predictions = collect_records(
        with_language(
            documents(spark, rows).withColumn("Score", F.lit("replaced")), model
        )
    )
    assert [row["lang_pred"] for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "en",
        "de",
    ]
    assert [row["score"] for row in predictions[:4]] == pytest.approx(
        [0, 0, 0, 0.8], abs=0.05
    )
    assert_colliding_columns_preserved(predictions)
    assert [
        row["doc_id"]
        for row in collect_records(
            filter_by_language(documents(spark, rows), model, ["de"], 0.9)
        )
    ] == [None]


def test_language_spans_cover_every_byte(spark, model):
    text = ENGLISH_TEXT * 10 + GERMAN_TEXT * 10
    spans = language_spans(documents(spark, [(1, text), (2, None)]), model).collect()
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert len(labels) == len(text.encode())
    assert labels[:620].count("en") > 560 and labels[620:].count("de") > 560


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = documents(
        spark,
        [(1, "words", None), (2, "42", "en")],
        "doc_id long, text string, lang string",
    )
    empty_model = train_language_model(docs)
    assert collect_as_dict(with_language(docs, empty_model), "doc_id", "lang_pred") == {
        1: "und",
        2: "und",
    }
    assert collect_as_dict(filter_by_language(docs, empty_model), "doc_id", "text") == {
        1: "words"
    }
    assert language_spans(docs, empty_model).count() == 0
