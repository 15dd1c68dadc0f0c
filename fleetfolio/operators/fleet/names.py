"""Fuzzy-match manufacturer names by edit distance, using blocking to avoid a cross join.

Names are compared in *normalized form*: letters and digits only, lower-cased, accents kept. Each
form gets signatures (blocking keys), at least one of which any form within the edit threshold is
guaranteed to share. Candidate pairs come from joining on these signatures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.components import connected_components
from fleetfolio.operators.relational import lookup_join, union_all
from fleetfolio.session import checkpoint_dataframe, get_shuffle_partitions
from fleetfolio.sources.scratch import materialize

# The number of deletion variants grows polynomially with length, so longer forms use segment signatures.
MAX_SHORT_NAME_LENGTH = 48
# A segment shared by more known forms than this is not selective enough, so those forms are matched on the remainder.
CROWD = 8


def normalize_name(name: Column | str) -> Column:
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{Nd}]+", ""))


def count_spellings(
    sources: Sequence[DataFrame], column: str = "manufacturer"
) -> DataFrame:
    """Return each distinct non-null name with its row count (``mentions``) and normalized ``form``."""
    names = union_all([source.select(column) for source in sources]).dropna()
    return (
        names.groupBy(column)
        .agg(F.count("*").alias("mentions"))
        .withColumn("form", normalize_name(column))
    )


def suggest_manufacturers(
    inventory: DataFrame, certificates: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest certified spelling, if any, for each inventory spelling with no exact match.

    Ties are broken by highest certificate count, then lexicographically.
    """
    certified = checkpoint_dataframe(count_spellings([certificates]))
    unmatched = checkpoint_dataframe(
        count_spellings([inventory]).join(certified, "manufacturer", "left_anti")
    )
    preferred = certified.groupBy("form").agg(
        F.min(_spelling_sort_key()).alias("choice")
    )
    matches = find_fuzzy_matches(
        unmatched.select("form").distinct(), preferred, max_distance
    )
    best_matches = matches.groupBy("form").agg(
        F.min(F.struct("distance", "choice")).alias("best")
    )
    return lookup_join(unmatched, best_matches, ["form"]).selectExpr(
        "manufacturer",
        "mentions AS inventory_rows",
        "best.choice.manufacturer AS matched_manufacturer",
        "best.distance",
    )


def find_fuzzy_matches(
    queries: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """Join each query ``form`` to the rows of ``known`` within ``max_distance`` edits.

    The result includes ``known_form`` and ``distance``. Empty forms never match.
    """
    pairs = generate_candidate_pairs(queries, known, max_distance)
    matches = pairs.withColumn(
        "distance", F.levenshtein("form", "known_form", max_distance)
    ).filter("distance >= 0")
    return lookup_join(
        matches, known.withColumnRenamed("form", "known_form"), ["known_form"], "inner"
    )


def generate_candidate_pairs(
    queries: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct (``form``, ``known_form``) pairs that may be within ``max_edits`` of each other.

    Two matching forms still match after a shared segment is removed. Forms with a high-frequency segment are
    therefore matched on their remainders, repeating until the segments are rare or the remainders are short.
    """
    tolerances = (max_edits, 0)
    query_signatures = []
    known_signatures = []
    sides = [
        forms.filter("form != ''").selectExpr("form", "form AS rest")
        for forms in (queries, known)
    ]
    while sides:
        segments = [
            _generate_segment_signatures(side, max_edits, tol)
            for side, tol in zip(sides, tolerances)
        ]
        deletions = [
            _generate_deletion_signatures(side, max_edits, tol)
            for side, tol in zip(sides, tolerances)
        ]
        hot_keys = materialize(
            segments[1].groupBy("signature").count().filter(F.col("count") > CROWD),
            "crowded-segments",
        )
        query_signatures += [deletions[0], segments[0]]
        known_signatures += [
            deletions[1],
            lookup_join(segments[1], hot_keys, ["signature"], "left_anti"),
        ]
        remainders = (
            lookup_join(side, hot_keys, ["signature"], "left_semi").select(
                "form", "rest"
            )
            for side in segments
        )
        sides = (
            []
            if hot_keys.isEmpty()
            else [materialize(side.distinct(), "name-rests") for side in remainders]
        )
    known = union_all(known_signatures).selectExpr("form AS known_form", "signature")
    # Force a sort-merge join: Spark's size estimate ignores the signatures per form, so broadcasting is unsafe.
    pairs = lookup_join(
        union_all(query_signatures), known.hint("merge"), ["signature"], "inner"
    )
    return materialize(pairs.select("form", "known_form").distinct(), "name-pairs")


def cluster_names(sources: Sequence[DataFrame]) -> DataFrame:
    """Cluster spellings connected by a chain of single edits, using the most frequent as the canonical name."""
    # Names with the same normalized form share a node. A name whose form is empty gets its own node.
    node = F.expr("unhex(md5(coalesce(nullif(form, ''), manufacturer)))")
    names = checkpoint_dataframe(count_spellings(sources).withColumn("node", node))
    forms = names.filter("form != ''").select("node", "form").distinct()
    components = connected_components(_build_single_edit_edges(forms))
    clustered = lookup_join(names, components, ["node"]).withColumn(
        "group", F.coalesce("component", "node")
    )
    clusters = clustered.groupBy("group").agg(
        F.min(_spelling_sort_key())["manufacturer"].alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(clustered, clusters, ["group"]).select(
        "manufacturer", "mentions", "canonical_name", "group_size"
    )


def _build_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Build edges that connect all forms one edit apart, without enumerating every pair.

    Each pattern replaces one character with a wildcard or inserts one. Forms that share a pattern
    are within one edit of each other, so linking each to the minimum node is enough. An unshared
    pattern produces an edge to null, which connects nothing.
    """
    patterns = (
        _repartition_for_explode(forms)
        .selectExpr("*", "explode(sequence(1, length(form) + 1)) AS place")
        .selectExpr("*", "explode(array(0, 1)) AS covered")
        .selectExpr("node", "unhex(md5(overlay(form, '*', place, covered))) AS pattern")
    )
    node_bounds = patterns.groupBy("pattern").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    return lookup_join(
        patterns, node_bounds.filter("least != greatest"), ["pattern"]
    ).select("node", "least")


def _generate_deletion_signatures(
    forms: DataFrame, max_edits: int, tolerance: int
) -> DataFrame:
    """Generate one ``signature`` per deletion variant for each ``form`` whose remainder (``rest``) is short.

    The known side's length decides whether a pair uses deletion or segment signatures. That length is not
    available on the query side, which passes a ``tolerance`` to cover every length and shift within it.
    """
    short_forms = _repartition_for_explode(
        forms.filter(F.length("rest") - tolerance <= MAX_SHORT_NAME_LENGTH)
    )
    return short_forms.select(
        "form",
        F.explode(
            F.array_distinct(_hash_deletion_variants(F.col("rest"), max_edits))
        ).alias("signature"),
    )


def _hash_deletion_variants(
    form: Column, max_edits: int, start: Column | int = 1
) -> Column:
    """Hash every variant of ``form`` with up to ``max_edits`` characters deleted.

    Two forms within that edit distance always share a variant.
    """
    if max_edits == 0:
        return F.array(F.xxhash64(form))

    def hash_variants_at(position: Column) -> Column:
        return _hash_deletion_variants(
            F.overlay(form, F.lit(""), position, 1), max_edits - 1, position
        )

    # Deleting at position length + 1 is a no-op, which covers variants with fewer deletions.
    return F.flatten(
        F.transform(F.sequence(F.lit(start), F.length(form) + 1), hash_variants_at)
    )


def _generate_segment_signatures(
    forms: DataFrame, max_edits: int, tolerance: int
) -> DataFrame:
    """Generate segment signatures for each ``form`` whose remainder (``rest``) is long.

    By the pigeonhole principle, at least one of ``max_edits + 1`` segments is unedited, though possibly shifted.
    Each output row has the ``form``, a segment's ``signature``, and ``rest`` with that segment removed.
    """
    offsets = f"explode(sequence({-tolerance}, {tolerance}))"
    return (
        forms.selectExpr("*", f"{offsets} AS growth")
        .selectExpr("*", "length(rest) + growth AS known_length")
        .filter(F.col("known_length") > MAX_SHORT_NAME_LENGTH)
        .selectExpr(
            "*",
            f"int(known_length div {max_edits + 1}) AS width",
            f"explode(sequence(0, {max_edits})) AS segment",
        )
        .selectExpr("*", f"{offsets} AS shift")
        .selectExpr("*", "segment * width + 1 + shift AS start")
        .filter("start > 0")
        .selectExpr(
            "form",
            "xxhash64(known_length, segment, substr(rest, start, width)) AS signature",
            "overlay(rest, '', start, width) AS rest",
        )
    )


def _repartition_for_explode(forms: DataFrame) -> DataFrame:
    """Repartition so that even a small input uses every core, since each form explodes into many rows."""
    spark = forms.sparkSession
    return forms.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def _spelling_sort_key() -> Column:
    """Return a key that sorts spellings by descending frequency, then lexicographically."""
    return F.struct((-F.col("mentions")).alias("rarity"), "manufacturer")
