import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfolio.llm import jaccard_join
from fleetfolio.llm.jaccard_join import drop_near_duplicates, jaccard_components
from fleetfolio.llm.shingles import prefix_signatures
from tests.llm.support import (
    ASCII_LOWER,
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    brute_force_connected_components,
    simulate_table_size,
    random_words,
)
from tests.support import collect_records

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "One",
    "one\x0b",
    "one two",
    "ONE\ftwo",
    "É b c",
    "é b c",
    "a b",
    "a b",
    "a\0",
]


def get_shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def make_near_duplicate_corpus():
    """Generate near-duplicates above and below the threshold, edit chains, passage combinations and edge cases."""
    rng = random.Random(1)
    base = random_words(rng, 120)
    long_doc = random_words(rng, 60_000)
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(250)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 30),
    ]
    for length in (14, 33, 66, 130):
        words = random_words(rng, length)
        texts += [words := apply_random_edits(rng, words, 1) for _ in range(12)]
    passages = [random_words(rng, rng.randrange(3, 40)) for _ in range(9)]
    texts += [
        [word for passage in passages if rng.random() < 0.6 for word in passage]
        for _ in range(200)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize(("size", "percent", "large"), [(3, 90, False), (5, 80, True)])
def test_components_match_brute_force(spark, monkeypatch, size, percent, large):
    simulate_table_size(monkeypatch, large)
    monkeypatch.setattr(jaccard_join, "PACK_TOKENS", 10_000)
    texts = make_near_duplicate_corpus()
    shingle_sets = {doc_id: get_shingles(text, size) for doc_id, text in texts.items()}

    def is_similar(left, right):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        return n_shared > 0 and 100 * n_shared >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        )

    components = brute_force_connected_components(shingle_sets, is_similar)
    actual = jaccard_components(
        documents(spark, texts.items()), size, percent / 100, block_bytes=50_000
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300), st.sampled_from([10, 50, 80, 90, 100]), st.integers(0, 2**32)
)
def test_similar_sets_share_a_signature_within_size_bounds(n_shared, percent, seed):
    rng = np.random.default_rng(seed)
    n_unshared = n_shared * 100 // percent - n_shared
    tokens = np.sort(rng.integers(2**64, size=n_shared + n_unshared, dtype=np.uint64))
    membership = rng.permutation(
        [0] * n_shared + rng.choice(rng.choice([1, 2], 3), n_unshared).tolist()
    )
    levels = np.where(
        membership,
        rng.choice([0, 3, 8, 14], len(membership)),
        rng.choice(rng.choice([3, 8, 14], 2), len(membership)),
    )
    masks = [membership != excluded for excluded in (1, 2)]
    left, right = (
        prefix_signatures(tokens[mask], levels[mask], Fraction(percent, 100))
        for mask in masks
    )
    assert any(
        left[key] >= masks[1].sum() and right[key] >= masks[0].sum()
        for key in left.keys() & right.keys()
    )


def test_rare_tokens_are_indexed_individually_and_frequent_token_combinations_scale_linearly():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**63, size=20_000, dtype=np.uint64)
    )
    unique, rare, frequent = (
        prefix_signatures(tokens, np.full(20_000, level), Fraction(9, 10))
        for level in (0, 2, 20)
    )
    assert not unique
    assert list(rare) == tokens[:2001].tolist()
    assert 2001 <= len(frequent) < 20_000 and frequent.keys().isdisjoint(
        tokens.tolist()
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b  c"),
        (3, "x"),
        (3, "x"),
        (4, "y"),
        (4, "z"),
        (5, None),
        (6, None),
        (None, "a b c"),
    ]
    deduped_rows = collect_records(drop_near_duplicates(documents(spark, rows)))
    expected = [
        (1, "A b  c"),
        (3, "x"),
        (4, "z"),
        (5, None),
        (6, None),
        (None, "a b c"),
    ]
    assert (
        sorted([(row["doc_id"], row["text"]) for row in deduped_rows], key=str)
        == expected
    )
    assert_colliding_columns_preserved(deduped_rows)


def test_zero_threshold_raises_value_error(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), threshold=0)
