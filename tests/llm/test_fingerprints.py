import random
from os.path import commonprefix

from fleetfolio.llm.fingerprints import (
    common_extensions,
    compare_texts,
    fingerprint,
    span_fingerprints,
)
from fleetfolio.llm.prefix_hashes import BASES, PRIMES

SCHEMA = "text string, other string, pairs array<struct<a: int, b: int>>"


def polynomial_hash(text):
    hashes = [0] * len(PRIMES)
    for char in reversed(text):
        hashes = [
            (value * int(base) + ord(char) + 1) % int(prime)
            for value, (base,), (prime,) in zip(hashes, BASES, PRIMES)
        ]
    return "".join(f"{value:08x}" for value in hashes)


def test_fingerprints_and_common_extensions_match_brute_force(spark):
    rng = random.Random(7)

    def random_text():
        return "".join(rng.choices("a\0😀", [12, 1, 1], k=rng.randrange(30)))

    rows = [
        (
            random_text(),
            random_text(),
            [(rng.randrange(-2, 33), rng.randrange(-2, 33)) for _ in range(6)],
        )
        for _ in range(200)
    ]
    rows += [(None, None, [(None, 3)]), ("a", "a", None), rows[0]]
    columns = [
        fingerprint("text"),
        span_fingerprints("text", "pairs"),
        common_extensions("text", "other", "pairs"),
    ]
    for (left, right, pairs), actual in zip(
        rows, spark.createDataFrame(rows, SCHEMA).select(*columns).collect()
    ):
        left, right, pairs = (
            left or "",
            right or "",
            [(max(a or 0, 0), max(b, 0)) for a, b in pairs or []],
        )
        assert actual[0] == polynomial_hash(left)
        assert actual[1] == [polynomial_hash(left[a:b]) for a, b in pairs]
        assert actual[2] == [len(commonprefix([left[a:], right[b:]])) for a, b in pairs]


def test_compare_texts_returns_prefix_suffix_and_similarity(spark):
    long_text = "ab" * 600_000
    cases = [
        (None, "", 0, 0, 1.0),
        ("", "x", 0, 0, 0.0),
        ("same", "same", 4, 0, 1.0),
        ("aaaa", "aa", 2, 0, 0.5),
        ("é-one-😀!", "é-two-😀!", 2, 3, 0.625),
        (
            long_text,
            long_text[:900_000] + "X" + long_text[900_001:],
            900_000,
            299_999,
            1 - 1 / len(long_text),
        ),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "text string, other string"
    )
    for (_, _, *expected), (actual,) in zip(
        cases, pairs_df.select(compare_texts("text", "other")).collect()
    ):
        assert [actual.common_prefix, actual.common_suffix, actual.likeness] == expected
        assert (actual.fingerprint == actual.other_fingerprint) == (
            actual.likeness == 1
        )
    assert pairs_df.limit(0).select(compare_texts("text", "other")).collect() == []


def test_similarity_counts_matching_text_between_edits(spark):
    rng = random.Random(8)
    text, unrelated = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé😀 ", k=5000)) for _ in range(2)
    )
    cases = [
        (f"X{text[1:-1]}X", 4998 / 5000),
        ("".join(char if i % 10 else "X" for i, char in enumerate(text)), 0.9),
        (f"X{text[:1000]}{'X' * 700}{text[1000:3000]}{text[3400:]}X", 4600 / 5302),
        (f"{text[:100]}X{text[101:104]}X{text[105:]}", 4998 / 5000),
        (text[2500:] + text[:2500], 0.5),
        (f"X{unrelated}X", 0.0),
    ]
    pairs_df = spark.createDataFrame(
        [(text, other) for other, _ in cases], "text string, other string"
    )
    result_df = pairs_df.select(
        compare_texts("text", "other")["likeness"],
        compare_texts("other", "text")["likeness"],
    )
    assert list(map(tuple, result_df.collect())) == [
        (similarity, similarity) for _, similarity in cases
    ]
