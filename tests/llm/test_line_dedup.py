import random
import time
from collections import Counter
from itertools import product

import pytest
import regex
from pyspark.sql import functions as F

from fleetfolio.llm import line_dedup, word_segments
from fleetfolio.llm.line_dedup import dedup_lines, normalise_lines, within_edits
from fleetfolio.llm.simhash import BITS, with_simhash
from fleetfolio.sources.scratch import ScratchSpace
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    brute_force_connected_components,
    simulate_table_size,
    random_words,
)
from tests.support import collect_as_dict, collect_records


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def fingerprints(spark, lines, n_longs):
    df = spark.createDataFrame(
        list(enumerate(lines)), "number long, words array<string>"
    )
    simhashes = collect_as_dict(
        with_simhash(df, "words", n_longs), "number", "fingerprint"
    )
    return [
        sum(chunk << BITS * i for i, chunk in enumerate(simhashes[line_id]))
        for line_id in range(len(lines))
    ]


def test_normalise_lines_extracts_lowercase_words(spark):
    rng = random.Random(1)
    alphabet = [*map(chr, range(256)), *"Жж語\u0301\u2003", *" " * 40]
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)]
    words_by_line = [
        regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()) for line in lines
    ]
    result_df = normalise_lines(
        documents(spark, enumerate([*lines, None]), "number long, line string")
    )
    assert collect_as_dict(result_df, "number", "line") == {
        i: " ".join(words) for i, words in enumerate(words_by_line) if words
    }


def test_simhash_matches_majority_vote_at_every_lane_width(spark):
    sizes = [0, 1, 2, 9, 127, 128, 16_383, 16_384, 40_000]
    word_hashes = (
        spark.range(max(sizes))
        .select(F.xxhash64(F.xxhash64(F.col("id").cast("string"))))
        .toArrow()[0]
        .to_numpy()
    )
    expected = [
        sum(
            int(2 * (word_hashes[:size] >> bit & 1).sum() > size) << bit
            for bit in range(BITS)
        )
        for size in sizes
    ]
    assert (
        fingerprints(
            spark, [[str(word) for word in range(size)] * 2 for size in sizes], 1
        )
        == expected
    )


def test_within_edits_matches_brute_force(spark):
    rng = random.Random(2)
    cases = [
        (
            *(random_words(rng, rng.randrange(1, 9), 3) for _ in range(2)),
            rng.randrange(4),
        )
        for _ in range(600)
    ]
    df = spark.createDataFrame(
        cases, "one array<string>, other array<string>, limit int"
    )
    actual = df.select(within_edits(df.one, df.other, df["limit"])).collect()
    assert [row[0] for row in actual] == [
        edit_distance(left, right) <= max_edits for left, right, max_edits in cases
    ]


def test_keeps_one_line_per_connected_component(spark, monkeypatch):
    simulate_table_size(monkeypatch, large=True)
    rng = random.Random(3)
    base, chain = random_words(rng, 40), random_words(rng, 60)
    lines = [apply_random_edits(rng, base, rng.randrange(3)) for _ in range(120)]
    lines += [chain := apply_random_edits(rng, chain, 1) for _ in range(40)]
    lines += [rng.sample(base, len(base)) for _ in range(5)] + [
        random_words(rng, 30) for _ in range(30)
    ]
    rng.shuffle(lines)

    def is_similar(left, right):
        return 5 * edit_distance(lines[left], lines[right]) <= max(
            len(lines[left]), len(lines[right])
        )

    expected_ids = set(
        brute_force_connected_components(range(len(lines)), is_similar).values()
    )
    assert 36 < len(expected_ids) < 90

    def build_texts(line_ids):
        return {
            doc_id: "\n".join(
                " ".join(lines[n])
                for n in range(3 * doc_id, 3 * doc_id + 3)
                if n in line_ids
            )
            for doc_id in range(65)
        }

    assert collect_as_dict(
        dedup_lines(documents(spark, build_texts(range(len(lines))).items())),
        "doc_id",
        "text",
    ) == build_texts(expected_ids)


@pytest.mark.parametrize("percent", [40, 80, 90])
def test_matches_all_pairs_at_similarity_threshold(spark, percent):
    rng, lines = random.Random(percent), []
    for length in [*range(1, 27), 30, 40, 55]:
        for vocab_size in (4, 100_000):
            base, max_edits = (
                random_words(rng, length, vocab_size),
                length * (100 - percent) // 100,
            )
            deleted_positions = {i * length // max_edits for i in range(max_edits)}
            lines += [
                base,
                apply_random_edits(rng, base, max_edits),
                apply_random_edits(rng, base, max_edits + 1),
                base[max_edits:],
            ]
            lines.append(
                [word for i, word in enumerate(base) if i not in deleted_positions]
            )
    lines = [line for line in rng.sample(lines, len(lines)) if line]

    def is_similar(left, right):
        max_length = max(len(lines[left]), len(lines[right]))
        has_overlap = not set(lines[left]).isdisjoint(lines[right])
        return (
            has_overlap
            and 100 * edit_distance(lines[left], lines[right])
            <= (100 - percent) * max_length
        )

    expected_ids = set(
        brute_force_connected_components(range(len(lines)), is_similar).values()
    )
    deduped_df = dedup_lines(
        documents(spark, enumerate(map(" ".join, lines))), percent / 100
    )
    assert {
        doc_id
        for doc_id, text in collect_as_dict(deduped_df, "doc_id", "text").items()
        if text
    } == expected_ids


def find_segment_matches(spark, lines, scratch):
    df = spark.createDataFrame(
        list(enumerate(map(" ".join, lines))), "node long, words string"
    )
    return word_segments.shared_segments(
        scratch.store(word_segments.segment_lines(df, 0.8)), 0.8, scratch
    )


def test_lines_are_encoded_as_four_bytes_per_word(spark):
    words = [
        "a",
        "été",
        "x" * 8,
        "x" * 15,
        "x" * 16,
        "x" * 300,
        *random_words(random.Random(9), 3_000, 500),
    ]
    line_df = word_segments.segment_lines(
        spark.createDataFrame([(" ".join(words),)], "words string"), 0.8
    )
    encoded, word_ids = line_df.select(
        "words", word_segments.word_ids(line_df.words)
    ).first()
    assert len(encoded) == 4 * len(words)
    assert list(map(word_ids.index, word_ids)) == list(map(words.index, words))


def test_window_search_runs_once_per_pass(spark, configure, monkeypatch, capsys):
    simulate_table_size(monkeypatch, large=True)
    configure({"spark.sql.adaptive.enabled": "false"})
    original_store = ScratchSpace.store
    monkeypatch.setattr(
        ScratchSpace,
        "store",
        lambda scratch, df: df.explain() or original_store(scratch, df),
    )
    with ScratchSpace(spark, "test") as scratch:
        find_segment_matches(spark, [random_words(random.Random(10), 30)], scratch)
    plans = capsys.readouterr().out
    assert plans.count("ShuffledHashJoin") == 2
    # Segments are generated three times: for the sample, for the common buckets, and once shared by both joins.
    assert plans.count("Generate explode(starts") == 3


def test_most_lines_sharing_only_a_common_phrase_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(word_segments, "WORDS_PER_PASS", 1)
    rng = random.Random(5)
    lines = [
        ["it", "is", "of", "a", *random_words(rng, length)]
        for length in (12, 76)
        for _ in range(100)
    ]
    lines += [[*lines[0][:-1], "changed"], [*lines[100][:-1], "changed"]]
    with ScratchSpace(spark, "test") as scratch:
        matches = find_segment_matches(spark, lines, scratch)
        nodes = {row.node for row in matches.segments.union(matches.windows).collect()}
        # Of the 9,900 pairs that share only the phrase, one passes the sketch filter as a false positive.
        assert nodes >= {0, 100, 200, 201} and len(nodes) <= 6
        assert (
            len({path.rpartition("/")[0] for path in matches.windows.inputFiles()})
            == word_segments.MAX_PASSES
        )


def windows_by_pass(spark, lines):
    with ScratchSpace(spark, "test") as scratch:
        windows_df = find_segment_matches(spark, lines, scratch).windows
        rows = windows_df.select(F.input_file_name(), "node", "first").collect()
    return [(path.rpartition("/")[0], node, first) for path, node, first in rows]


def test_windows_are_generated_only_in_passes_matching_line_length(spark, monkeypatch):
    rng = random.Random(14)
    lines = 2 * [
        random_words(rng, length)
        for length in (50, 100, 200, 400)
        for _ in range(800 // length)
    ]
    single_pass = windows_by_pass(spark, lines)
    monkeypatch.setattr(word_segments, "WORDS_PER_PASS", 1)
    multi_pass = windows_by_pass(spark, lines)
    assert sorted(window[1:] for window in multi_pass) == sorted(
        window[1:] for window in single_pass
    )
    n_passes = Counter(node for _, node in {window[:2] for window in multi_pass})
    assert len(n_passes) == len(lines) and max(n_passes.values()) == 2


def test_equal_length_lines_are_balanced_across_passes(spark, monkeypatch):
    monkeypatch.setattr(word_segments, "WORDS_PER_PASS", 1)
    rng = random.Random(15)
    windows = windows_by_pass(spark, 2 * [random_words(rng, 100) for _ in range(50)])
    expected_counts = [
        len(windows) / word_segments.MAX_PASSES
    ] * word_segments.MAX_PASSES
    assert list(
        Counter(pass_dir for pass_dir, *_ in windows).values()
    ) == pytest.approx(expected_counts, rel=0.1)


def test_word_ids_does_not_copy_long_line_per_word(spark):
    line_df = spark.createDataFrame(
        [(random.Random(16).randbytes(2_000_000),)], "words binary"
    )
    with ScratchSpace(spark, "test") as scratch:
        line_df, start_time = scratch.store(line_df), time.monotonic()
        assert (
            line_df.select(F.size(word_segments.word_ids(line_df.words))).first()[0]
            == 500_000
        )
    # Copying the line for each word would move a terabyte.
    assert time.monotonic() - start_time < 20


def test_substitutions_in_long_lines_are_counted_without_alignment(spark):
    df = spark.range(200_000, 200_001).select(F.sequence(F.lit(1), "id").alias("one"))
    df = df.withColumn(
        "other",
        F.transform("one", lambda word: F.when(word % 5 == 0, -word).otherwise(word)),
    )
    start_time = time.monotonic()
    assert df.select(within_edits(df.one, df.other, F.lit(40_000))).first()[0]
    # An alignment would compare over ten billion pairs of words.
    assert time.monotonic() - start_time < 20


def test_long_and_repetitive_lines_match_at_edit_limit_across_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(word_segments, "WORDS_PER_PASS", 1)
    rng = random.Random(6)
    lines = []
    expected_ids = set()
    for length, max_repeats, extra_edits in product(
        [16, 35, 59, 60, 64, 70, 130, 300], [1, 12], [0, 1]
    ):
        for replacement in ([], ["changed"]):
            base = [
                word
                for word in random_words(rng, length)
                for _ in range(rng.randint(1, max_repeats))
            ]
            # Space edits at least four words apart so they affect as many segments as possible.
            edit_positions = rng.sample(range(1, length, 4), length // 5 + extra_edits)
            edited = [
                replacement if i in edit_positions else [word]
                for i, word in enumerate(base[:length])
            ]
            expected_ids |= {len(lines), len(lines) + extra_edits}
            lines += [base[:length], [word for words in edited for word in words]]
    deduped_df = dedup_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert {
        doc_id
        for doc_id, text in collect_as_dict(deduped_df, "doc_id", "text").items()
        if text
    } == expected_ids


def get_retained_line_ids(spark, lines):
    deduped_df = dedup_lines(documents(spark, enumerate(map(" ".join, lines))))
    return {
        doc_id
        for doc_id, text in collect_as_dict(deduped_df, "doc_id", "text").items()
        if text
    }


def test_common_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_store = ScratchSpace.store
    passage = random_words(rng, 60)
    lines = [
        random_words(rng, n_words) + passage + random_words(rng, n_words)
        for n_words in (15, 3)
        for _ in range(200)
    ]
    lines.append(apply_random_edits(rng, lines[0], 10))

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        if stored_df.columns == ["longer", "shorter"]:
            pair_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_spy)
    assert get_retained_line_ids(spark, lines) == set(range(201))
    assert pair_counts and sum(pair_counts) < len(lines)


@pytest.mark.parametrize("crowd, sample_step", [(0, 1), (8, 3)])
def test_dedup_with_hot_segments_matches_brute_force(
    spark, monkeypatch, crowd, sample_step
):
    monkeypatch.setattr(word_segments, "CROWD", crowd)
    monkeypatch.setattr(word_segments, "SAMPLE_STEP", sample_step)
    rng, lines = random.Random(8), []
    passage = random_words(rng, 16)
    for n_words, vocab_size, max_repeats in product(
        [1, 2, 3, 4, 6, 9], [5, 100_000], [1, 1, 12]
    ):
        context_words = [
            word
            for word in random_words(rng, n_words, vocab_size)
            for _ in range(rng.randint(1, max_repeats))
        ]
        split_index = rng.randrange(len(context_words))
        base = context_words[:split_index] + passage + context_words[split_index:]
        max_edits = len(base) // 5
        lines += [
            base,
            apply_random_edits(rng, base, max_edits),
            apply_random_edits(rng, base, max_edits + 1),
            base[max_edits:],
        ]
        lines.append(
            [
                word if word in passage or i % 4 else "changed"
                for i, word in enumerate(base)
            ]
        )
    rng.shuffle(lines)

    def is_similar(left, right):
        return 5 * edit_distance(lines[left], lines[right]) <= max(
            len(lines[left]), len(lines[right])
        )

    assert get_retained_line_ids(spark, lines) == set(
        brute_force_connected_components(range(len(lines)), is_similar).values()
    )


def test_lines_with_incidental_common_phrases_are_not_split_into_words(
    spark, monkeypatch
):
    rng = random.Random(11)
    split_counts = []
    original_rarest_words = line_dedup.rarest_words
    passages = [
        [f"passage{passage_id}word{i}" for i in range(12)] for passage_id in range(4)
    ]
    lines = [
        [*random_words(rng, 4), *passage, *random_words(rng, 76), *"abcdefgh"]
        for passage in passages * 10
    ]
    # Edit each of the other segments so this near-duplicate can only be matched through the passage.
    near_duplicate = [
        "changed" if i in range(16, 92, 4) else word for i, word in enumerate(lines[0])
    ][1:]
    for _ in range(200):
        first, second, third = rng.sample(passages, 3)
        lines.append(
            random_words(rng, 5)
            + first[:4]
            + second[4:8]
            + third[8:]
            + random_words(rng, 83)
        )

    def rarest_words_spy(hot_lines_df, *args):
        split_counts.append(hot_lines_df.count())
        return original_rarest_words(hot_lines_df, *args)

    monkeypatch.setattr(line_dedup, "rarest_words", rarest_words_spy)
    assert get_retained_line_ids(spark, [*lines, near_duplicate]) == set(
        range(len(lines))
    )
    assert split_counts == [41]


def test_hot_segment_candidates_include_all_lines_at_edit_limit(spark, monkeypatch):
    monkeypatch.setattr(word_segments, "CROWD", 0)
    rng, lines = random.Random(12), []
    for length, max_repeats, replacement in product(
        [16, 35, 60, 64, 70, 100, 130, 300], [1, 12], [[], ["changed"]]
    ):
        positions = range(1, length, 4)
        for edit_positions in (
            positions[: length // 5],
            positions[-(length // 5) :],
            rng.sample(positions, length // 5),
        ):
            base = [
                word
                for word in random_words(rng, length)
                for _ in range(rng.randint(1, max_repeats))
            ]
            edited = [
                replacement if i in edit_positions else [word]
                for i, word in enumerate(base[:length])
            ]
            lines += [base[:length], [word for words in edited for word in words]]
    with ScratchSpace(spark, "test") as scratch:
        segment_index = find_segment_matches(spark, lines, scratch).offers(scratch)
        for sketch_limit in (word_segments.SKETCHED_OFFERS, 0):
            monkeypatch.setattr(word_segments, "SKETCHED_OFFERS", sketch_limit)
            assert {
                row.node for row in segment_index.crowded_lines(scratch).collect()
            } == set(range(len(lines)))


def test_lines_indexed_by_a_hot_passage_are_not_probed_against_it(spark, monkeypatch):
    rng = random.Random(13)
    probe_dfs = []
    original_with_line_totals = word_segments._with_line_totals
    passage = random_words(rng, 60)
    lines = [passage + random_words(rng, 20) for _ in range(30)] + [
        ["shifted", *passage, *random_words(rng, 10)]
    ]
    monkeypatch.setattr(
        word_segments,
        "_with_line_totals",
        lambda df: probe_dfs.append(df) or original_with_line_totals(df),
    )
    with ScratchSpace(spark, "test") as scratch:
        assert find_segment_matches(spark, lines, scratch).offers(
            scratch
        ).crowded_lines(scratch).count() == len(lines)
        assert {row.node for row in probe_dfs[0].collect()} == {30}


def test_preserves_line_order_in_long_documents(spark):
    lines = [f"line{i}" for i in range(200)]
    texts = {1: "\n".join(lines[::5]), 2: "\n".join(lines + lines)}
    remaining_lines = [line for i, line in enumerate(lines) if i % 5]
    assert collect_as_dict(
        dedup_lines(documents(spark, texts.items())), "doc_id", "text"
    ) == {1: texts[1], 2: "\n".join(remaining_lines)}


def test_dedup_lines_handles_edge_cases(spark):
    long_line = random_words(random.Random(4), 50_000)
    cases = [
        (
            1,
            "Hello, World!\n\n---\nhello  world\r\nÉté 2\n",
            "Hello, World!\n\n---\nÉté 2\n",
            1,
        ),
        (2, " * HELLO\tWORLD * \n---\nété 2\nété 3", "---\nété 3", 2),
        (2, "another text under the same id", "another text under the same id", 0),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, " ".join(long_line), " ".join(long_line), 0),
        (6, " ".join([*long_line[:30_000], "changed", *long_line[30_001:]]), "", 1),
        (7, "sent twice", "sent twice", 0),
        (7, "sent twice", "sent twice", 0),
        (None, "été 3\nno id", "no id", 1),
    ]
    rows = collect_records(dedup_lines(documents(spark, [case[:2] for case in cases])))
    actual = [(row["doc_id"], row["text"], row["n_lines_removed"]) for row in rows]
    assert sorted(actual, key=str) == sorted(
        [(doc_id, *expected) for doc_id, _, *expected in cases], key=str
    )
    assert_colliding_columns_preserved(rows)
