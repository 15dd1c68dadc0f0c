"""Judge web captures by block and allow lists as they stood at fetch time, using built-in functions only.

A list is a log of dated entries with the columns ``list_name``, ``pattern``, ``action`` (block, allow or
remove), ``effective_at`` and ``expires_at``. A pattern is a host, perhaps with a path, and covers its
subdomains and everything below that path. Schemes, users, ports, queries and fragments do not matter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.llm.rows import pack_rows, unpack_rows
from fleetfolio.operators.relational import lookup_join
from fleetfolio.sources.scratch import materialize

# Of entries that compete on equal terms, the one whose action comes last here wins.
ACTIONS = ["remove", "allow", "block"]
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?(?=[/?#]|\s*$)([^?#]*)"
# Microseconds that lie beyond all timestamps.
UNBOUNDED_MICROS = 2**58
MICROS_PER_DAY = 86_400 * 10**6
# Each scale of time bins is 2 to the power of this times as wide as the one before.
SCALE_STEP = 5


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each entry held: ``list_name``, the canonical ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    An entry holds from its ``effective_at`` until, exclusively, it expires or its list has a later entry for
    the pattern. Null times are open ends. At one instant, block overrides allow and allow overrides remove.
    Entries without a host or a known action are ignored, repeats count once, and a null list name is ``''``.
    """
    dated = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        _to_micros("effective_at", -UNBOUNDED_MICROS).alias("start"),
        F.struct(
            _action_priority("action").alias("strength"),
            _to_micros("expires_at", UNBOUNDED_MICROS).alias("end"),
            "action",
        ).alias("entry"),
    ).filter("entry.strength > 0 AND pattern NOT LIKE '/%'")
    changes = dated.groupBy("list_name", "pattern", "start").agg(
        F.max("entry").alias("entry")
    )

    # The next change is sought within the day and then among the days, so a busy pattern is never sorted whole.
    changes = changes.withColumn("day", F.expr(f"start div {MICROS_PER_DAY}"))
    same_day = ["list_name", "pattern", "day"]
    next_day = F.lead(F.min("start")).over(
        Window.partitionBy("list_name", "pattern").orderBy("day")
    )
    days = changes.groupBy(*same_day).agg(next_day.alias("next_day"))
    next_change = F.coalesce(
        F.lead("start").over(Window.partitionBy(*same_day).orderBy("start")), "next_day"
    )
    spans = changes.join(days, same_day).withColumn(
        "end", F.least("entry.end", next_change)
    )
    return spans.filter("entry.action != 'remove' AND start < end").select(
        "list_name",
        "pattern",
        "entry.action",
        F.timestamp_micros(F.nullif(F.col("start"), F.lit(-UNBOUNDED_MICROS))).alias(
            "valid_from"
        ),
        F.timestamp_micros(F.nullif(F.col("end"), F.lit(UNBOUNDED_MICROS))).alias(
            "valid_to"
        ),
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures``, which have ``url`` and ``fetched_at``, with a ``verdict`` and the interval that decided it.

    Of the entries that held at fetch time, the one with the longest host and then the longest path decides;
    among equals, block wins, and then the last list by name. The verdict is its action, ``unlisted`` if
    there is none, or ``invalid`` for a capture without a host or a time. ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to`` are null then. Every row keeps its place, repeated or not, and a URL of
    any length is looked up under no more names than the deepest entry calls for.
    """
    intervals = materialize(validity_intervals(entries), "list-intervals")
    depth = {
        "n_labels": F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")),
        "n_segments": F.size(F.array_remove(F.split("pattern", "/"), "")) - 1,
    }
    intervals = intervals.withColumns(depth)
    deepest = intervals.agg(*[F.zeroifnull(F.max(name)) for name in depth]).first()

    rows = pack_rows(captures, url=F.col("url"), time=_to_micros("fetched_at", None))
    fetches = rows.select("url", "time").dropna().distinct()
    parsed = fetches.withColumns(
        {"labels": _host_labels("url"), "segments": _path_segments("url")}
    )
    probes = parsed.select(
        "url", "time", F.explode(_covering_patterns(*deepest)).alias("pattern")
    )

    shown = ["list_name", "pattern", "valid_from", "valid_to"]
    rule = F.max(F.struct(*depth, _action_priority("action"), *shown, "action")).alias(
        "rule"
    )
    judged = lookup_join(
        rows,
        _join_active_intervals(probes, intervals).groupBy("url", "time").agg(rule),
        ["url", "time"],
    )
    valid = F.isnotnull("time") & (F.array_size(_host_labels("url")) > 0)
    verdict = F.when(valid, F.coalesce("rule.action", F.lit("unlisted"))).otherwise(
        "invalid"
    )
    return unpack_rows(
        judged, verdict=verdict, **{name: F.col("rule")[name] for name in shown}
    )


def _join_active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join of each probe with the intervals of its ``pattern`` that contain its ``time``.

    An interval is filed in the bins of the finest scale at which it touches no more than two. A probe looks
    into one bin of each scale that its pattern uses, and so meets a few dozen intervals per list at most.
    """
    spans = intervals.withColumns(
        {
            "start": _to_micros("valid_from", -UNBOUNDED_MICROS),
            "end": _to_micros("valid_to", UNBOUNDED_MICROS),
        }
    )
    spans = spans.withColumn(
        "scale", F.expr(f"int(ceil(log2(end - start) / {SCALE_STEP})) * {SCALE_STEP}")
    )
    filed = spans.withColumn(
        "bin",
        F.expr(
            "explode(sequence(shiftright(start, scale), shiftright(end - 1, scale)))"
        ),
    )
    listed = lookup_join(
        probes, spans.select("pattern", "scale").distinct(), ["pattern"], "inner"
    )
    binned = listed.withColumn("bin", F.expr("shiftright(time, scale)"))
    return lookup_join(binned, filed, ["pattern", "scale", "bin"], "inner").filter(
        "start <= time AND time < end"
    )


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Every suffix of the host in ``labels`` with every prefix of the path in ``segments``, up to the given depths."""
    labels = F.col("labels")
    segments = F.col("segments")
    host_depths = F.slice(F.sequence(F.lit(0), F.size(labels)), 2, max_labels)
    path_depths = F.slice(F.sequence(F.lit(0), F.size(segments)), 1, max_segments + 1)

    def under_host(count: Column) -> Column:
        return F.transform(
            path_depths,
            lambda depth: _build_pattern(
                F.slice(labels, -count, count), F.slice(segments, 1, depth)
            ),
        )

    return F.flatten(F.transform(host_depths, under_host))


def _host_labels(url: str) -> Column:
    return F.filter(
        F.split(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), r"\."),
        lambda label: ~label.isin("", "*"),
    )


def _path_segments(url: str) -> Column:
    """The steps of the path, with percent escapes decoded and ``.`` and ``..`` resolved."""
    path = F.rtrim(F.regexp_extract(url, URL_PATTERN, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )

    def walk(steps: Column, step: Column) -> Column:
        back = F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(0)))
        return F.when(step == "..", back).otherwise(F.array_append(steps, step))

    steps = F.filter(F.split(decoded, "/"), lambda step: ~step.isin("", "."))
    return F.when(
        decoded.contains(".."),
        F.aggregate(steps, F.array().cast("array<string>"), walk),
    ).otherwise(steps)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.array_join(segments, "/"))


def _action_priority(action: str) -> Column:
    return F.array_position(F.lit(ACTIONS), F.col(action))


def _to_micros(time: str, missing: int | None) -> Column:
    return F.coalesce(F.unix_micros(F.col(time).cast("timestamp")), F.lit(missing))
