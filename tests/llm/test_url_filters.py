import random
from datetime import UTC, datetime, timedelta

from fleetfolio.llm.url_filters import ACTIONS, classify_captures
from tests.llm.support import assert_colliding_columns_preserved, documents
from tests.support import collect_as_dict, collect_records

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "number long, url string, fetched_at timestamp"


def timestamp_at_hour(hour):
    return (
        None
        if hour is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )


def replay_filter_log(log, host, path, as_of_hour):
    """Replay the filter log up to `as_of_hour` and return the highest-precedence (list name, action)."""
    state = {}
    for start, _, end, action, list_name, rule_host, rule_path in sorted(log):
        if (
            start <= as_of_hour
            and f".{host}".endswith(f".{rule_host}")
            and f"{path}/".startswith(f"{rule_path}/")
        ):
            state[rule_host.count("."), rule_path.count("/"), list_name] = (
                action if as_of_hour < end else "remove"
            )
    active_rules = [
        (*depth, ACTIONS.index(action), list_name, action)
        for (*depth, list_name), action in state.items()
        if action != "remove"
    ]
    return max(active_rules)[-2:] if active_rules else (None, "unlisted")


def test_verdicts_match_filter_log_replay(spark):
    rng = random.Random(8)
    hosts = ["a.test", "b.a.test", "c.b.a.test", "ba.test"]
    paths = ["", "/x", "/x/y", "/xy"]
    log = []
    for _ in range(300):
        start, action = rng.randrange(400), rng.choice(ACTIONS)
        end = start + rng.choice([0, 1, 3, 30, 10**6])
        log.append(
            (
                start,
                ACTIONS.index(action),
                end,
                action,
                *map(rng.choice, ("pq", hosts, paths)),
            )
        )
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-20, 450))
        for _ in range(1500)
    ]
    entries = [
        (
            list_name,
            host + path,
            action,
            timestamp_at_hour(start),
            timestamp_at_hour(end),
        )
        for start, _, end, action, list_name, host, path in log
    ]
    captures = [
        (i, f"https://{host}{path}", timestamp_at_hour(hour))
        for i, (host, path, hour) in enumerate(fetches)
    ]

    rows = collect_records(
        classify_captures(
            documents(spark, captures, CAPTURE_SCHEMA),
            documents(spark, entries * 2, ENTRY_SCHEMA),
        )
    )
    actual = sorted((row["number"], row["list_name"], row["verdict"]) for row in rows)
    assert actual == [
        (i, *replay_filter_log(log, *fetch)) for i, fetch in enumerate(fetches)
    ]
    assert_colliding_columns_preserved(rows)


def test_normalizes_urls_and_handles_invalid_rows(spark):
    entries = [
        (None, "*.Bad.test/a b", "block", None, None),
        ("x", None, "block", None, None),
        ("x", "ok.test", None, None, None),
    ]
    blocked_urls = [
        "HTTP://user:pw@WWW.BAD.TEST.:8080/a%20b/?q=1#top",
        " bad.test:80//c/../a b/./d",
        "//bad.test/a b" + "/deep" * 20_000,
        "https://" + "sub." * 5000 + "bad.test/a b",
    ]
    unlisted_urls = [
        "https://bad.test/A b",
        "https://bad.test@ok.test/a b",
        "https://ok.test/?u=bad.test/a b",
        "http://[::1]/%zz",
    ]
    cases = [(url, 1, "block") for url in blocked_urls] + [
        (url, 1, "unlisted") for url in unlisted_urls
    ]
    cases += [
        (None, 1, "invalid"),
        ("", 1, "invalid"),
        ("file:///a b", 1, "invalid"),
        (blocked_urls[0], None, "invalid"),
    ]
    cases += cases[:1]
    captures_df = documents(
        spark,
        [(i, url, timestamp_at_hour(hour)) for i, (url, hour, _) in enumerate(cases)],
        CAPTURE_SCHEMA,
    )
    actual = collect_as_dict(
        classify_captures(captures_df, documents(spark, entries, ENTRY_SCHEMA)),
        "number",
        "verdict",
    )
    assert actual == {i: verdict for i, (_, _, verdict) in enumerate(cases)}


def test_handles_empty_inputs(spark):
    captures_df = documents(
        spark, [(1, "https://a.test", timestamp_at_hour(1))], CAPTURE_SCHEMA
    )
    empty_entries_df = documents(spark, [], ENTRY_SCHEMA)
    assert collect_as_dict(
        classify_captures(captures_df, empty_entries_df), "number", "verdict"
    ) == {1: "unlisted"}
    assert classify_captures(captures_df.limit(0), empty_entries_df).count() == 0
