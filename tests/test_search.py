"""Test exact search, approximate search and clustering against brute-force NumPy results."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetfolio.functions.top_matches import ColumnPair, SearchSpec
from fleetfolio.functions.vectors import is_finite_nonzero, to_matrix, normalize_rows
from fleetfolio.operators.search import answers, approximate
from fleetfolio.operators.search.approximate import (
    CellIndex,
    find_approximate_neighbours,
    prune_duplicate_vectors,
)
from fleetfolio.operators.search.clustering import fit_clusters
from fleetfolio.operators.search.embedding import with_embedding
from fleetfolio.operators.search.similarity import (
    find_nearest_neighbours,
    find_nearest_neighbours_by_group,
)
from fleetfolio.plans.search import search_library
from fleetfolio.queries.inputs import read_library_chunks
from fleetfolio.queries.search import index, retrieval
from fleetfolio.sources.keyed_table import TableNotFound
from fleetfolio.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_counting_embedder,
    make_cover_table,
    get_executed_plan,
    make_html_table,
    collect_as_dict,
    write_input_file,
    make_html_page,
    collect_records,
    reports,
    table,
)

NEIGHBOUR_SEARCH = SearchSpec(
    "id", ("other_id",), 3, other=ColumnPair("owner", "owner")
)


@pytest.fixture(scope="module")
def library(spark, large_data):
    chunks_df = with_embedding(read_library_chunks(spark, large_data)).filter(
        is_finite_nonzero("embedding")
    )
    return (
        chunks_df.select("chunk_id", "file_path", "embedding")
        .toArrow()
        .sort_by("chunk_id")
    )


def make_embeddings_df(spark, matrix, **columns):
    data = {"id": np.arange(len(matrix)), "owner": np.arange(len(matrix)), **columns}
    return spark.createDataFrame(
        pa.table({**data, "embedding": np.asarray(matrix, float).tolist()})
    ).repartition(4)


def as_candidates(df):
    return df.withColumnRenamed("id", "other_id")


def compute_cosine_similarities(matrix, candidate_mask):
    return np.where(
        candidate_mask,
        (normalize_rows(matrix) @ normalize_rows(matrix).T).round(9),
        -np.inf,
    )


def brute_force_top_k(scores, k):
    for query_id, row in enumerate(scores):
        for rank, neighbour_id in enumerate(np.argsort(-row, kind="stable")[:k], 1):
            if np.isfinite(row[neighbour_id]):
                yield query_id, rank, row[neighbour_id], neighbour_id


def validate_and_compute_recall(matches, scores, k):
    """Validate the ranks, uniqueness and scores of ``matches``, then return recall@k."""
    matches = sorted(map(tuple, matches))
    assert [row[:2] for row in matches] == [
        row[:2] for row in brute_force_top_k(scores, k)
    ]
    assert matches == sorted(matches, key=lambda row: (row[0], -row[2], row[3]))
    assert len(
        {(query_id, neighbour_id) for query_id, _, _, neighbour_id in matches}
    ) == len(matches)
    assert all(
        abs(scores[query_id, neighbour_id] - score) < 1e-6
        for query_id, _, score, neighbour_id in matches
    )
    kth_scores = np.sort(scores, axis=1)[:, -k]
    return np.mean(
        [score >= kth_scores[query_id] - 1e-6 for query_id, _, score, _ in matches]
    )


def test_is_finite_nonzero_rejects_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None],
        [1.0, float("nan")],
        [float("inf")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in [*invalid_vectors, [0.0, -2.0]]],
        "embedding array<float>",
    )
    assert collect_records(df.filter(is_finite_nonzero("embedding"))) == [
        {"embedding": [0.0, -2.0]}
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 10])
def test_exact_search_with_ties_filters_and_score_threshold(
    spark, configure, broadcast_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(1)
    matrix = rng.integers(-1, 2, (150, 3)).astype(float)
    owners = rng.integers(5, size=150)
    paths = rng.choice(["/a/1", "/a%/2", "/A/3", "/é/4"], 150).tolist()
    folders = rng.choice(["/a", "/a%", "/é/", "/none", "", None], 150).tolist()
    df = make_embeddings_df(spark, matrix, owner=owners, path=paths, folder=folders)
    spec = replace(
        NEIGHBOUR_SEARCH, k=4, min_score=0.5, prefix=ColumnPair("folder", "path")
    )
    prefix_mask = np.array(
        [[path.startswith(folder or "") for path in paths] for folder in folders]
    )
    scores = compute_cosine_similarities(
        matrix, prefix_mask & (owners[:, None] != owners)
    )
    matches_df = find_nearest_neighbours(
        df, as_candidates(df), spec, broadcast_rows, tile_rows=40
    )
    assert sorted(map(tuple, matches_df.collect())) == list(
        brute_force_top_k(np.where(scores >= 0.5, scores, -np.inf), 4)
    )


def test_exact_search_within_groups_of_any_size(spark):
    matrix = np.random.default_rng(2).normal(size=(120, 4))
    groups = np.array([0] * 100 + [1] * 17 + [2] * 2 + [3])
    df = make_embeddings_df(spark, matrix, group=groups)
    matches_df = find_nearest_neighbours_by_group(
        df, as_candidates(df), NEIGHBOUR_SEARCH, ["group"], tile_rows=30
    )
    assert (
        validate_and_compute_recall(
            matches_df.collect(),
            compute_cosine_similarities(
                matrix, (groups[:, None] == groups) & ~np.eye(120, dtype=bool)
            ),
            3,
        )
        == 1
    )


@pytest.mark.parametrize("codebook_size", [256, 4])
def test_approximate_search_recall_with_skewed_groups_and_duplicates(
    spark, monkeypatch, codebook_size
):
    monkeypatch.setattr(approximate, "CODEBOOK_SIZE", codebook_size)
    matrix = np.random.default_rng(3).normal(size=(3000, 8))
    matrix[:1000] = matrix[0]
    groups = np.array([0] * 2500 + [1] * 450 + [2] * 47 + [3] * 2 + [4])
    df = make_embeddings_df(spark, matrix, group=groups)
    matches_df = find_approximate_neighbours(
        df, as_candidates(df), NEIGHBOUR_SEARCH, 0.9, ("group",), cell_rows=50
    )
    scores = compute_cosine_similarities(
        matrix, (groups[:, None] == groups) & ~np.eye(3000, dtype=bool)
    )
    assert 0.85 <= validate_and_compute_recall(matches_df.collect(), scores, 3) < 1
    repartitioned_df = df.repartition(7, "embedding")
    assert_same_rows(
        find_approximate_neighbours(
            repartitioned_df,
            as_candidates(repartitioned_df),
            NEIGHBOUR_SEARCH,
            0.9,
            ("group",),
            cell_rows=50,
        ),
        matches_df,
    )


def test_excess_duplicate_vectors_are_pruned_from_candidates(spark):
    candidates_df = as_candidates(make_embeddings_df(spark, [[1, 2]] * 500 + [[2, 1]]))
    assert sorted(
        row.other_id
        for row in prune_duplicate_vectors(candidates_df, NEIGHBOUR_SEARCH).collect()
    ) == [0, 1, 2, 3, 500]
    two_owners_df = prune_duplicate_vectors(
        candidates_df.withColumn("owner", candidates_df.owner % 2), NEIGHBOUR_SEARCH
    )
    assert sorted(row.other_id for row in two_owners_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        500,
    ]
    assert re.search(
        r"WindowGroupLimit .*dense_rank.*Partial", get_executed_plan(two_owners_df)
    )


def test_search_probes_more_cells_when_all_candidates_share_query_document(spark):
    matrix = np.random.default_rng(4).normal(size=(600, 2))
    owners = np.array([1] * 3 + [0] * 597)
    df = make_embeddings_df(spark, matrix, owner=owners)
    matches_df = CellIndex.build(as_candidates(df), cell_rows=20).search(
        df, NEIGHBOUR_SEARCH, probes=2
    )
    assert (
        validate_and_compute_recall(
            matches_df.collect(),
            compute_cosine_similarities(matrix, owners[:, None] != owners),
            3,
        )
        > 0.99
    )


@pytest.mark.parametrize("within", [(), ("group",)])
def test_reloaded_cell_index_returns_same_results_as_original(spark, warehouse, within):
    df = make_embeddings_df(
        spark, np.random.default_rng(5).normal(size=(900, 4)), group=np.arange(900) % 2
    )
    original_index = CellIndex.build(as_candidates(df), within, cell_rows=25)
    original_index.store(warehouse, "cells")
    matches_df = CellIndex.load(warehouse, "cells").search(
        df.filter("id < 2"), NEIGHBOUR_SEARCH, probes=3
    )
    assert matches_df.count() == 6
    assert_same_rows(
        matches_df,
        original_index.search(df, NEIGHBOUR_SEARCH, probes=3).filter("id < 2"),
    )


def test_approximate_similarity_search_meets_minimum_recall(spark, large_data):
    exact_matches = collect_records(retrieval.similarity_search(spark, large_data))
    kth_scores = {
        row["question_id"]: row["score"] for row in exact_matches if row["rank"] == 5
    }
    approximate_matches = collect_records(
        retrieval.approximate_similarity_search(spark, large_data)
    )
    assert len(approximate_matches) == len(exact_matches)
    assert sum(
        row["score"] >= kth_scores[row["question_id"]] - 1e-6
        for row in approximate_matches
    ) >= 0.85 * len(exact_matches)


def test_related_chunks_come_from_other_documents(spark, large_data, library):
    chunk_positions = {
        chunk_id: i for i, chunk_id in enumerate(library["chunk_id"].to_pylist())
    }
    document_ids = np.unique(library["file_path"].to_pylist(), return_inverse=True)[1]
    related_rows = retrieval.related_chunks(spark, large_data).collect()
    matches = [
        (chunk_positions[chunk_id], rank, score, chunk_positions[neighbour_id])
        for chunk_id, rank, neighbour_id, score in related_rows
    ]
    assert (
        validate_and_compute_recall(
            matches,
            compute_cosine_similarities(
                to_matrix(library["embedding"]), document_ids[:, None] != document_ids
            ),
            3,
        )
        >= 0.85
    )


def test_dense_neighbours_share_query_label(spark, large_data):
    vectors = (
        spark.read.parquet(f"{large_data}/embeddings.parquet")
        .toArrow()
        .sort_by("vec_id")
    )
    labels = vectors["label"].to_numpy()
    scores = compute_cosine_similarities(
        to_matrix(vectors["embedding"]),
        (labels[:, None] == labels) & ~np.eye(len(labels), dtype=bool),
    )
    for target_recall, min_recall in ((0.92, 0.9), (1.0, 0.99)):
        matches_df = retrieval.dense_vector_neighbours(
            spark, large_data, recall=target_recall
        )
        assert (
            validate_and_compute_recall(
                matches_df.select("vec_id", "rank", "score", "neighbor_id").collect(),
                scores,
                5,
            )
            >= min_recall
        )


def test_dense_neighbour_score_loss_is_bounded_for_large_label_group(spark, tmp_path):
    matrix = np.random.default_rng(7).normal(size=(5000, 64)).astype(np.float32)
    write_input_file(
        tmp_path,
        "embeddings",
        [
            {"vec_id": i, "embedding": row.tolist(), "label": 1}
            for i, row in enumerate(matrix)
        ],
    )
    exact_scores = np.sort(
        compute_cosine_similarities(matrix.astype(float), ~np.eye(5000, dtype=bool)),
        axis=1,
    )[:, -5:]
    approximate_scores = (
        retrieval.dense_vector_neighbours(spark, tmp_path, recall=0)
        .toArrow()["score"]
        .to_numpy()
    )
    assert len(approximate_scores) == exact_scores.size
    assert 0 < exact_scores.mean() - approximate_scores.mean() <= 0.025


def test_approximate_search_reuses_stored_index_without_source_documents(
    spark, small_data, tmp_path
):
    first_run_df = retrieval.approximate_similarity_search(
        spark, small_data, output=tmp_path / "index"
    )
    write_input_file(
        tmp_path,
        "search_questions",
        pq.read_table(f"{small_data}/search_questions.parquet"),
    )
    assert_same_rows(
        retrieval.approximate_similarity_search(
            spark, tmp_path, output=tmp_path / "index"
        ),
        first_run_df,
    )


def test_library_search_uses_stored_index_and_filters_by_folder(
    spark, tiny_data, warehouse
):
    questions_df = read_table(spark, tiny_data, "search_questions")
    with pytest.raises(TableNotFound):
        search_library(warehouse, questions_df)
    first_run_df = index.stored_index_search(spark, tiny_data, output=warehouse.root)
    embedder, embedded_count = make_counting_embedder(spark)
    assert_same_rows(
        search_library(warehouse, questions_df, embedder=embedder), first_run_df
    )
    assert embedded_count.value == questions_df.dropna(subset=["question"]).count()
    folder_matches = collect_records(
        first_run_df.join(questions_df, "question_id").dropna(subset=["folder"])
    )
    assert folder_matches and all(
        row["source_uri"].startswith(row["folder"]) for row in folder_matches
    )


def test_index_clusters_converge(spark, large_data, library, tmp_path):
    assignments = (
        index.index_clusters(spark, large_data, output=tmp_path)
        .toArrow()
        .sort_by("chunk_id")
    )
    assert assignments["chunk_id"].to_pylist() == library["chunk_id"].to_pylist()
    matrix = to_matrix(library["embedding"])
    cluster_ids = assignments["cluster_id"].to_numpy()
    assert set(cluster_ids) == set(range(16))
    centroids = np.array(
        [matrix[cluster_ids == cluster].mean(axis=0) for cluster in range(16)]
    )
    distances = np.stack(
        [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(cluster_ids)), cluster_ids]
    assert assignments["distance"].to_numpy() == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.98
    assert (assigned_distances**2).sum() <= 0.9 * (
        (matrix - matrix.mean(axis=0)) ** 2
    ).sum()
    stored_centroids = (
        spark.read.parquet(str(tmp_path / "search_chunks_vs_index_centres"))
        .orderBy("cluster_id")
        .toArrow()
    )
    assert to_matrix(stored_centroids["centre"]) == pytest.approx(centroids)


def test_clusters_converge_regardless_of_partitioning(spark):
    matrix = np.random.default_rng(6).normal(size=(4000, 3))
    df = make_embeddings_df(spark, matrix)
    model = fit_clusters(df, 3)
    cluster_ids = model.assign(df).toArrow().sort_by("id")["cluster_id"].to_numpy()
    assert model.centres == pytest.approx(
        np.array([matrix[cluster_ids == cluster].mean(axis=0) for cluster in range(3)])
    )
    assert (
        np.mean(
            np.linalg.norm(matrix[:, None] - model.centres, axis=2).argmin(axis=1)
            == cluster_ids
        )
        >= 0.98
    )
    assert fit_clusters(df.repartition(7, "embedding"), 3).centres == pytest.approx(
        model.centres
    )


def test_fewer_distinct_vectors_than_k_get_one_cluster_each(spark):
    df = make_embeddings_df(spark, [[1, 0]] * 20_000 + [[0, 1], [-1, 0]])
    assignments_df = fit_clusters(df, 16).assign(df)
    assert sorted(
        collect_as_dict(
            assignments_df.groupBy("cluster_id").count(), "cluster_id", "count"
        ).values()
    ) == [1, 1, 20_000]
    assert assignments_df.filter("distance > 0 OR cluster_id > 2").isEmpty()


def make_salt_fog_report(
    manufacturer, equipment_type, certificate_number, threshold, result
):
    cover_fields = {
        "Manufacturer": manufacturer,
        "Equipment Type": equipment_type,
        "Certification ID": f"C-{certificate_number}",
        "Model Number": "M",
    }
    results_table = make_html_table(
        ["Test Name", "Threshold", "Result"],
        ["Salt Fog", threshold, result],
        ["Heat", "90", "PASS"],
    )
    return make_html_page(make_cover_table(cover_fields), results_table)


def make_questions_df(spark, *texts):
    rows = [
        {"question_id": question_id, "question": text}
        for question_id, text in enumerate(texts)
    ]
    return table(spark, "search_questions", rows)


def test_prompt_includes_cited_passages_and_question(spark):
    documents_df = reports(
        spark, {"a": make_salt_fog_report("Acme", "Pump", 1, "24 h", "FAIL")}
    )
    questions_df = make_questions_df(
        spark, "Acme pump salt fog threshold?", "zebra", None
    )
    answers_df = answers.generate_answers(
        answers.retrieve_cited_passages(documents_df, questions_df),
        questions_df,
        lambda prompt: prompt,
    )
    answers_by_id = collect_as_dict(answers_df, "question_id", "answer")
    assert all(
        part in answers_by_id[0]
        for part in ("[C-1, model M]", "24 h", "Acme pump salt fog threshold?")
    )
    assert answers_by_id[1] == answers_by_id[2] == answers.NO_ANSWER_MESSAGE
