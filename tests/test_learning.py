"""Tests for trained models: accuracy on held-out data and absence of data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetfolio.functions.vectors import to_matrix
from fleetfolio.operators.fleet.forecast import forecast_emergency_repairs
from fleetfolio.operators.search.embedding import with_embedding
from fleetfolio.operators.search.learned_embedding import TermModel, fit_term_model
from fleetfolio.operators.text_classifier import (
    apply_rules,
    learn_rules,
    route_questions,
)
from fleetfolio.queries.fleet.questions import (
    FORECAST_CUTOFF,
    emergency_repair_forecast,
)
from fleetfolio.queries.inputs import (
    read_archived_reports,
    certificates,
    read_library_chunks,
)
from fleetfolio.queries.reports.archive import (
    FIELD_TRAINING_CUTOFF,
    LEARNED_FIELDS,
    learned_field_extraction,
)
from fleetfolio.queries.search.index import learned_chunk_embeddings
from fleetfolio.queries.search.retrieval import (
    ROUTING_TRAINING_CUTOFF,
    question_routing,
)
from fleetfolio.sources.tables import read_table
from tests.support import assert_same_rows, collect_as_dict, table


def area_under_roc(scores, is_positive):
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = is_positive.sum()
    return (
        (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(is_positive) - n_positive)
    )


def test_forecast_auc_and_calibration_over_180_day_horizon(spark, large_data):
    in_horizon = F.col("created_at").between(
        FORECAST_CUTOFF, FORECAST_CUTOFF + timedelta(180)
    )
    orders = (
        read_table(spark, large_data, "work_orders")
        .where(in_horizon)
        .where("work_order_type = 'Emergency Repair'")
    )
    emergency_asset_ids = {row.asset_id for row in orders.select("asset_id").collect()}
    forecast = collect_as_dict(
        emergency_repair_forecast(spark, large_data), "asset_id", "probability"
    )
    probabilities = np.array(list(forecast.values()))
    labels = np.array([asset_id in emergency_asset_ids for asset_id in forecast])
    assert area_under_roc(probabilities, labels) >= 0.76
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_forecast_ignores_post_cutoff_and_undated_orders(spark, tiny_data):
    inventory = read_table(spark, tiny_data, "equipment_inventory")
    orders = read_table(spark, tiny_data, "work_orders")
    pre_cutoff_orders = orders.where(F.col("created_at") < FORECAST_CUTOFF)
    assert_same_rows(
        *[
            forecast_emergency_repairs(inventory, df, FORECAST_CUTOFF)
            for df in (orders, pre_cutoff_orders)
        ]
    )


def test_forecast_returns_probability_without_order_history(spark):
    purchase_dates = {
        "old": FORECAST_CUTOFF.date() - timedelta(900),
        "new": FORECAST_CUTOFF.date(),
        "undated": None,
    }
    inventory = table(
        spark,
        "equipment_inventory",
        [
            {"asset_id": asset_id, "purchase_date": day}
            for asset_id, day in purchase_dates.items()
        ]
        * 2,
    )
    [row] = forecast_emergency_repairs(
        inventory, table(spark, "work_orders", []), FORECAST_CUTOFF
    ).collect()
    assert row.asset_id == "old"
    assert 0 < row.probability < 1


def test_learned_fields_match_held_out_responses(spark, large_data):
    predicted = (
        learned_field_extraction(spark, large_data).toPandas().set_index("file_path")
    )
    held_out = read_archived_reports(spark, large_data).where(
        F.col("ingested_at") >= FIELD_TRAINING_CUTOFF
    )
    assert len(predicted) == held_out.count()
    expected = (
        certificates(spark, large_data)
        .toPandas()
        .set_index("file_path")
        .reindex(predicted.index)
    )
    for name in LEARNED_FIELDS:
        assert predicted[name].notna().all()
        assert (predicted[name] == expected[name])[
            expected[name].notna()
        ].mean() >= 0.93, name


def test_out_of_vocabulary_text_falls_back_to_majority_class(spark):
    rows = [
        ("red", "a", None),
        ("red", "a", None),
        ("blue", "b", None),
        ("blue", "b", None),
        ("", "b", None),
    ]
    rules = learn_rules(
        spark.createDataFrame(rows, "text string, kind string, unseen string"),
        "text",
        ["kind", "unseen"],
    )
    texts = spark.createDataFrame(
        [(1, "RED!"), (2, "green"), (3, None)], "id int, text string"
    )
    predictions = apply_rules(rules, texts, ["id"], "text", ["kind", "unseen"])
    assert sorted(map(tuple, predictions.collect())) == [
        (1, "a", None),
        (2, "b", None),
        (3, "b", None),
    ]


def test_routing_is_accurate_on_held_out_questions_without_label_leakage(
    spark, small_data
):
    questions = read_table(spark, small_data, "search_questions")
    is_held_out = F.col("asked_at") >= ROUTING_TRAINING_CUTOFF
    predictions = question_routing(spark, small_data)
    held_out = (
        questions.where(is_held_out)
        .dropna(subset=["question", "route"])
        .join(predictions, "question_id")
    )
    assert (
        held_out.agg(F.avg(F.expr("int(route = predicted_route)"))).first()[0] >= 0.85
    )
    perturbed_questions = questions.withColumns(
        {
            "route": F.when(is_held_out, "data").otherwise(F.col("route")),
            "question": F.concat(F.lit(" "), F.upper("question")),
        }
    )
    assert_same_rows(
        route_questions(perturbed_questions, ROUTING_TRAINING_CUTOFF), predictions
    )


@pytest.mark.parametrize(
    ("label", "expected"), [("data", "data"), ("Data", "documents")]
)
def test_routing_falls_back_to_documents(spark, label, expected):
    training_fields = {
        "asked_at": ROUTING_TRAINING_CUTOFF - timedelta(1),
        "route": label,
    }
    rows = [
        {"question_id": i, "question": text, **training_fields}
        for i, text in enumerate(["count", "", " ", None])
    ]
    predictions = collect_as_dict(
        route_questions(
            table(spark, "search_questions", rows), ROUTING_TRAINING_CUTOFF
        ),
        "question_id",
        "predicted_route",
    )
    assert predictions == {0: expected, 1: "documents", 2: "documents", 3: "documents"}


def test_learned_embeddings_cluster_by_topic_and_are_reproducible_from_saved_model(
    spark, small_data, tmp_path
):
    chunks = read_library_chunks(spark, small_data)
    embeddings = learned_chunk_embeddings(spark, small_data, output=tmp_path)
    embedded_chunks = embeddings.join(chunks, "chunk_id").toArrow()
    vectors = to_matrix(embedded_chunks["embedding"])
    paths = np.array(embedded_chunks["file_path"].to_pylist())
    assert vectors.shape == (chunks.count(), 64)
    assert set(np.linalg.norm(vectors, axis=1).round(6)) == {0, 1}
    topics = np.array([path.split("/")[-2] for path in paths])
    cross_file_mask = paths[:, None] != paths
    assert (
        area_under_roc(
            (vectors @ vectors.T)[cross_file_mask],
            (topics[:, None] == topics)[cross_file_mask],
        )
        >= 0.95
    )
    loaded_model = TermModel.from_table(
        spark.read.parquet(str(tmp_path / "term_model")), 64
    )
    assert_same_rows(
        with_embedding(chunks, embedder=loaded_model.embedder()).select(
            *embeddings.columns
        ),
        embeddings,
    )


def test_term_model_preserves_embedding_dimension_on_tiny_corpus(spark):
    model = fit_term_model(
        spark.createDataFrame(
            [("pump seal",), ("pump",), ("?",), (None,)], "chunk_to_embed string"
        )
    )
    lowercase_vector, uppercase_vector, oov_vector = model.embed(
        ["pump seal", "PUMP, SEAL", "fan"]
    )
    assert lowercase_vector.shape == (64,)
    assert np.array_equal(lowercase_vector, uppercase_vector)
    assert np.linalg.norm(lowercase_vector) == pytest.approx(1)
    assert not oov_vector.any()


def test_all_terms_are_embedded_when_vocabulary_exceeds_bucket_count(spark):
    texts = spark.range(300).selectExpr("concat('pump model', id) AS chunk_to_embed")
    model = fit_term_model(texts, dimension=8, n_buckets=32)
    assert model.embed([f"model{i}" for i in range(300)]).any(axis=1).all()


def test_forecast_uses_long_term_order_history(spark, tiny_data):
    inventory = read_table(spark, tiny_data, "equipment_inventory")
    orders = read_table(spark, tiny_data, "work_orders")
    old_orders = orders.withColumn(
        "created_at", F.lit(FORECAST_CUTOFF - timedelta(700))
    ).where("crc32(asset_id) % 2 = 0")
    baseline, with_old_orders = (
        forecast_emergency_repairs(inventory, df, FORECAST_CUTOFF)
        for df in (orders, orders.union(old_orders))
    )
    assert collect_as_dict(baseline, "asset_id", "probability") != collect_as_dict(
        with_old_orders, "asset_id", "probability"
    )
