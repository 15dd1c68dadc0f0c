from hashlib import sha256

from fleetfolio.llm.credentials import scan_credentials
from fleetfolio.llm.queries import credential_report
from tests.llm.support import documents

# All credentials in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "TESTONLY" * 2
HIGH_ENTROPY_TOKEN = "zQ8vN2xLp5Rt7Yw1Kc4Hj9Bm3Gd6Fs0AeUiOoXnM"
HEX_TOKEN = "0123456789abcdef" * 2

CASES = [
    (None, []),
    ("", []),
    (f'😀 Token = "{HEX_TOKEN}"', [("assign", HEX_TOKEN, []), ("hex", HEX_TOKEN, [])]),
    (
        f"token=token: abcdefg, {FAKE_ACCESS_KEY[:-1]}, {HEX_TOKEN[:23]}, toKen=abcdefg",
        [],
    ),
    (f"{HIGH_ENTROPY_TOKEN} alone", []),
    ("user = alice, see https://example.org/help", []),
    (
        f"{FAKE_ACCESS_KEY}\n{HIGH_ENTROPY_TOKEN}",
        [
            ("access", FAKE_ACCESS_KEY, ["secret"]),
            ("random", HIGH_ENTROPY_TOKEN, ["identifier"]),
        ],
    ),
    (f"{FAKE_ACCESS_KEY}\n\n{HIGH_ENTROPY_TOKEN}", [("access", FAKE_ACCESS_KEY, [])]),
    (
        f"{FAKE_ACCESS_KEY}\n[staging]\n{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_ACCESS_KEY, [])],
    ),
    (
        f"{FAKE_ACCESS_KEY}{' ' * 256}{HIGH_ENTROPY_TOKEN}",
        [
            ("access", FAKE_ACCESS_KEY, ["secret"]),
            ("random", HIGH_ENTROPY_TOKEN, ["identifier"]),
        ],
    ),
    (
        f"{FAKE_ACCESS_KEY}{' ' * 257}{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_ACCESS_KEY, [])],
    ),
    (
        "DB_HOST=db.example.org password: hunter22",
        [("host", "db.example.org", ["secret"]), ("assign", "hunter22", ["endpoint"])],
    ),
    (
        "postgres://bob:p!w@db.example.org:5432/app",
        [
            ("url_login", "bob", ["secret"]),
            ("url_password", "p!w", ["endpoint", "identifier"]),
            ("url_host", "db.example.org:5432", ["secret"]),
        ],
    ),
    (
        "x" * 1_000_000 + " user=al pwd=a!b2",
        [("login", "al", ["secret"]), ("passcode", "a!b2", ["identifier"])],
    ),
    (
        "user=al pwd=a!b2 " * 3000,
        [("login", "al", ["secret"]), ("passcode", "a!b2", ["identifier"])] * 3000,
    ),
]


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    findings_by_id = dict(
        scan_credentials(
            documents(spark, enumerate(text for text, _ in CASES))
        ).collect()
    )
    for doc_id, (text, expected) in enumerate(CASES):
        assert [
            (finding.kind, text[finding.start : finding.end], finding.linked)
            for finding in findings_by_id[doc_id]
        ] == expected


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, f"{' ' * 30}{HIGH_ENTROPY_TOKEN}"),
        (2, HEX_TOKEN),
        (2, HEX_TOKEN),
        (None, HEX_TOKEN),
        (None, "clean"),
    ]
    actual = [
        (doc_id, len(findings))
        for doc_id, findings in scan_credentials(documents(spark, rows)).collect()
    ]
    assert sorted(actual, key=str) == [
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 1),
        (None, 0),
        (None, 1),
    ]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        (None, (0, 0, 0), "", ""),
        (f'😀 Token = "{HEX_TOKEN}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        (
            f"{HEX_TOKEN}api_key:{FAKE_ACCESS_KEY}",
            (1, 1, 1),
            "hex:0:33,assign:32:60,access:40:60",
            "",
        ),
        ("secret=abcdef user=al", (1, 0, 0), "assign:0:13", ",login:19:21"),
    ]
    documents(spark, enumerate(case[0] for case in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(map(tuple, credential_report(spark, str(tmp_path)).collect())) == [
        (
            doc_id,
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]
