"""Scan texts for multi-part credentials: an identifier, a secret and an endpoint.

Strong matches are reported on their own. Weak matches, such as a user name, a host or a high-entropy
string, are reported only when an interval join finds a complementary part nearby in the same scope.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.rows import document_key, whole_text
from fleetfolio.operators.relational import lookup_join
from fleetfolio.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# A scope ends at a blank line or before a section heading such as "[production]".
SCOPE_END = r"\n[ \t\r]*(?=\n|\[[^\n\[\]]*\][ \t\r]*\n)"
ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""


def looks_random(value: str) -> bool:
    """Check whether a string has digits, mixed-case letters and at least four bits of entropy per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= 4


@dataclass(frozen=True)
class Kind:
    """A detection rule: group 1 of each leftmost non-overlapping match of ``pattern``, filtered by ``accepts``.

    The pattern must behave identically in RE2, which prefilters the texts, and in Python.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


CREDENTIAL_KINDS = (
    Kind(
        "assign",
        SECRET,
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    Kind("access", IDENTIFIER, True, r"(AKIA[A-Z0-9]{16,})"),
    Kind("hex", SECRET, True, r"([0-9a-f]{24,})"),
    Kind(
        "login",
        IDENTIFIER,
        False,
        rf"(?i)(?:(?:user|account)_?(?:name|id)?|login|client_?id){ASSIGNMENT_PATTERN}([\w.@-]+)",
    ),
    Kind("url_login", IDENTIFIER, False, r"://([^\s:/@]+):[^\s/@]+@"),
    Kind("url_password", SECRET, False, r"://[^\s:/@]*:([^\s/@]+)@"),
    Kind(
        "passcode",
        SECRET,
        False,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|[_-]key){ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    Kind("random", SECRET, False, r"([\w+/-]{32,}={0,2})", looks_random),
    Kind(
        "url_host", ENDPOINT, False, r"://(?:[^\s/@]+@)?([\w-]+(?:\.[\w-]+)*(?::\d+)?)"
    ),
    Kind(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:host|hostname|server|endpoint){ASSIGNMENT_PATTERN}([\w-]+(?:\.[\w-]+)+(?::\d+)?)",
    ),
)


def scan_credentials(
    docs: DataFrame, reach: int = 256, kinds: Sequence[Kind] = CREDENTIAL_KINDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` in its full text, sorted by start and then by ``kinds`` order.

    A finding has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``role``, ``strong``, and the
    roles of the parts ``linked`` to it; the secret itself is not copied. A secret is linked to an identifier or
    endpoint in the same scope at most ``reach`` code points away. Weak parts require such a link, and are
    dropped as duplicates if an earlier kind matched the same span. The span covers only the value; ``match_start``
    is the start of the full match, such as the variable name in an assignment.

    Null and empty texts have no findings. Each row is scanned independently, even if its id is null or duplicated.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    texts = docs.select(document_key().alias("key"), whole_text("text").alias("text"))
    parts = materialize(_candidate_parts(texts, kinds), "credential-parts")
    kind_cols = {
        name: F.lit([getattr(kind, name) for kind in kinds])[F.col("rank")]
        for name in ("name", "role", "strong")
    }
    confirmed_parts = _with_links(parts.withColumns(kind_cols), reach).filter(
        "strong OR size(linked) > 0"
    )

    finding = F.struct(
        "start",
        "rank",
        "end",
        F.col("name").alias("kind"),
        "role",
        "strong",
        "linked",
        "match_start",
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("rank")
    )
    doc_findings = lookup_join(
        texts.select("key"),
        confirmed_parts.groupBy("key").agg(sorted_findings.alias("findings")),
        ["key"],
    )
    return doc_findings.select(
        "key.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _candidate_parts(texts: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """Return each candidate part's document ``key``, ``scope``, ``match_start``, ``start``, ``end`` and kind ``rank``."""
    fields = ["key", "scope", "match_start", "start", "end", "rank"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = np.column_stack(
                [
                    pc.match_substring_regex(batch["text"], kind.pattern)
                    for kind in kinds
                ]
            )
            parts = [
                (row_index, *part)
                for row_index in np.flatnonzero(match_mask.any(axis=1))
                for part in _find_parts_in_text(
                    batch["text"][row_index].as_py(),
                    compress(enumerate(kinds), match_mask[row_index]),
                )
            ]
            row_index, *numeric_cols = (
                np.array(parts, np.int64).reshape(-1, len(fields)).T
            )
            yield pa.record_batch([batch["key"].take(row_index), *numeric_cols], fields)

    numeric_schema = ", ".join(f"{name} long" for name in fields[1:])
    return texts.mapInArrow(
        scan, f"key struct<doc_id: long, text_hash: long>, {numeric_schema}"
    )


def _find_parts_in_text(
    text: str, kinds: Iterator[tuple[int, Kind]]
) -> Iterator[tuple[int, int, int, int]]:
    scope_ends = [match.start() for match in re.finditer(SCOPE_END, text)]
    seen_spans = set()
    for rank, kind in kinds:
        for match in re.finditer(kind.pattern, text, re.ASCII):
            if (kind.strong or match.span(1) not in seen_spans) and kind.accepts(
                match[1]
            ):
                seen_spans.add(match.span(1))
                yield bisect_right(
                    scope_ends, match.start(1)
                ), match.start(), *match.span(1), rank


def _with_links(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` with an interval join, binned by ``reach`` code points to limit comparisons in long scopes."""

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / reach), F.floor(upper / reach))
        ).alias("bin")

    left = parts.select("*", explode_bins(reach)).alias("own")
    right = parts.select("*", explode_bins(0)).alias("other")
    join_condition = F.expr(
        f"""
        own.key = other.key AND own.scope = other.scope AND own.bin = other.bin
        AND (own.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(own.start, other.start) - least(own.end, other.end) BETWEEN 0 AND {reach}"""
    )
    grouped_pairs = left.join(right, join_condition, "left").groupBy(
        *[f"own.{name}" for name in parts.columns]
    )
    return grouped_pairs.agg(F.sort_array(F.collect_set("other.role")).alias("linked"))
