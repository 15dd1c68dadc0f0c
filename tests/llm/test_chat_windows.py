import random
from collections import defaultdict

from pyspark.sql import functions as F

from fleetfolio.llm.chat_template import parse_turns, extract_span_texts
from fleetfolio.llm.chat_windows import TOKENS_PER_TURN, WindowBudget, chat_windows
from tests.llm.support import documents

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = WindowBudget(
    tokens=60, history_tokens=25, history_turns=2, count_tokens=F.length
)


def windows_by_conversation(spark, rows, **options):
    windows_df = chat_windows(documents(spark, rows, SCHEMA), **options)
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns("text"),
            "targets": extract_span_texts("text", "loss_spans"),
        }
    )
    windows_by_conv_id = defaultdict(list)
    for window in sorted(parsed_df.collect(), key=lambda window: window.first_turn):
        windows_by_conv_id[window.conv_id].append(window)
    return windows_by_conv_id


def tokens(turns):
    return sum(len(text) + TOKENS_PER_TURN for _, text in turns)


def build_greedy_windows(turns, section_turns):
    system_turns = turns[:1] if turns[0][0] == "system" else []
    windows = [list(system_turns)]
    for index, turn in list(enumerate(turns))[len(system_turns) :]:
        if index > len(system_turns) and (
            index % section_turns == 0 or tokens([*windows[-1], turn]) > BUDGET.tokens
        ):
            history = turns[len(system_turns) : index][-BUDGET.history_turns :]
            while history and (
                tokens(history) > BUDGET.history_tokens
                or tokens([*system_turns, *history, turn]) > BUDGET.tokens
            ):
                history = history[1:]
            windows.append(system_turns + history)
        windows[-1].append(turn)
    return windows


def assert_round_trip(windows, turns):
    assert [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ] == turns
    assert [text for window in windows for text in window.targets] == [
        text for role, text in turns if role == "assistant"
    ]


def test_windows_match_greedy_reference_and_target_each_assistant_turn_once(spark):
    rng = random.Random(9)

    def generate_turn():
        return rng.choice(["system", "user", "assistant"]), "".join(
            rng.choices("aé😀", k=rng.choice([0, 3, 9, 20, 70]))
        )

    conversations = [
        [generate_turn() for _ in range(rng.randrange(1, 30))] for _ in range(80)
    ] + [[("system", "alone")]]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = windows_by_conversation(spark, rows, budget=BUDGET, section_turns=8)
    for conv_id, turns in enumerate(conversations):
        expected = [
            (window, tokens(window), tokens(window) > BUDGET.tokens)
            for window in build_greedy_windows(turns, 8)
        ]
        assert [
            (list(map(tuple, window.turns)), window.n_tokens, window.over_budget)
            for window in actual[conv_id]
        ] == expected
        assert_round_trip(actual[conv_id], turns)


def test_template_delimiters_in_text_cannot_inject_turns(spark):
    rng = random.Random(10)
    fragments = ["<", "\\", "/", "turn>", "says>", "</turn>", "<turn>", "\n", "$1"]
    turns = [
        (rng.choice(["assistant", "<says>"]), "".join(rng.choices(fragments, k=8)))
        for _ in range(400)
    ]
    assert_round_trip(
        windows_by_conversation(
            spark, [(1, index, *turn) for index, turn in enumerate(turns)]
        )[1],
        turns,
    )


def test_handles_nulls_duplicates_oversized_turns_and_empty_input(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "tie"),
        (None, -1, None, None),
        (None, 10**12, "assistant", long_text),
    ]
    rows += [(None, 2, "assistant", "twice")] * 2
    turns = [
        ("", ""),
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("user", "tie"),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert_round_trip(windows_by_conversation(spark, rows)[None], turns)
    assert not windows_by_conversation(spark, [])
