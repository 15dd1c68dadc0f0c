"""Tests for fuzzy name matching and clustering against a brute-force pairwise comparison."""

from collections import Counter
from random import Random

import pytest

from fleetfolio.operators.components import connected_components
from fleetfolio.operators.fleet import names as matching
from fleetfolio.operators.fleet.names import (
    MAX_SHORT_NAME_LENGTH,
    generate_candidate_pairs,
    cluster_names,
    suggest_manufacturers,
)
from fleetfolio.sources import scratch
from tests.support import collect_as_dict


def normalize_name(name):
    return "".join(filter(str.isalnum, name)).lower()


def edit_distance(left, right):
    if not normalize_name(left) or not normalize_name(right):
        return float("inf")
    costs = list(range(len(normalize_name(right)) + 1))
    for row, left_char in enumerate(normalize_name(left), 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(normalize_name(right)):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def generate_misspellings(seed):
    """Generate synthetic names of varying lengths, each with up to two random edits."""
    base_rng = Random(0)
    edit_rng = Random(seed)
    alphabet = "abAé𝒳7"
    lengths = [
        1,
        2,
        3,
        5,
        8,
        *range(MAX_SHORT_NAME_LENGTH - 2, MAX_SHORT_NAME_LENGTH + 4),
        90,
    ]
    names = ["", " ", "&"][seed % 2 :]
    for name in [
        "".join(base_rng.choices(alphabet, k=length)) for length in lengths
    ] * 5:
        for _ in range(edit_rng.randrange(3)):
            position = edit_rng.randint(0, len(name))
            name = (
                name[:position]
                + edit_rng.choice(["", "-", *alphabet])
                + name[position + edit_rng.randrange(2) :]
            )
        names.append(name)
    return names


def make_manufacturers_df(spark, names):
    return spark.createDataFrame(
        [(name,) for name in [*names, None]], "manufacturer string"
    )


@pytest.mark.parametrize(
    ("limit", "crowd"), [(1, matching.CROWD), (2, matching.CROWD), (2, 0)]
)
def test_suggestions_match_brute_force(spark, monkeypatch, limit, crowd):
    monkeypatch.setattr(matching, "CROWD", crowd)
    inventory_counts = Counter(generate_misspellings(2) + generate_misspellings(4))
    cert_counts = Counter(generate_misspellings(1)[:26])
    expected = {}
    for name in inventory_counts.keys() - cert_counts.keys():
        distance, _, match = min(
            (edit_distance(name, candidate), -count, candidate)
            for candidate, count in cert_counts.items()
        )
        expected[name] = (
            (inventory_counts[name], match, distance)
            if distance <= limit
            else (inventory_counts[name], None, None)
        )
    result = suggest_manufacturers(
        make_manufacturers_df(spark, inventory_counts.elements()),
        make_manufacturers_df(spark, cert_counts.elements()),
        limit,
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


def test_long_names_with_shared_prefix_do_not_generate_all_pairs(spark):
    normalized_names = spark.range(2000).selectExpr(
        "concat('internationalelectricalmachineryholdings', left(sha(string(id)), 14)) AS form"
    )
    assert (
        2000
        <= generate_candidate_pairs(normalized_names, normalized_names, 1).count()
        < 2100
    )


def test_clusters_match_brute_force(spark):
    sources = [generate_misspellings(2), generate_misspellings(3)]
    name_counts = Counter(sources[0] + sources[1])
    clusters = []
    for name in name_counts:
        linked_clusters = [
            cluster
            for cluster in clusters
            if any(edit_distance(name, member) <= 1 for member in cluster)
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in linked_clusters
        ] + [{name}.union(*linked_clusters)]
    expected = {
        name: (
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    }
    result = cluster_names([make_manufacturers_df(spark, names) for names in sources])
    assert {row[0]: row[1:] for row in result.collect()} == expected


@pytest.mark.parametrize("one_task_bytes", [0, scratch.ONE_TASK_BYTES])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr(scratch, "ONE_TASK_BYTES", one_task_bytes)
    chain = Random(0).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 2000)],
        (7, 7),
        (3000, 3000),
    ]
    result = collect_as_dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        "node",
        "component",
    )
    assert result == dict.fromkeys(range(1, 500), 0) | dict.fromkeys(
        range(1001, 2001), 1000
    )
