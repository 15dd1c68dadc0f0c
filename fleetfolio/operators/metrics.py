"""Metric models: dimensions and measures that are defined once and evaluated at any grain."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.operators.relational import union_all
from fleetfolio.sources.folders import Location
from fleetfolio.sources.scratch import materialize
from fleetfolio.sources.warehouse import Warehouse

ViewResolver = Callable[[str], DataFrame]
Filter = Mapping[str, object] | Column | str | None


@dataclass(frozen=True)
class Field:
    """A dimension or a measure, defined as a Spark SQL expression over the model's rows.

    ``joined`` marks fields that require the joined view; ``distinct`` marks distinct aggregates.
    """

    name: str
    sql: str
    comment: str
    joined: bool = False
    distinct: bool = False


@dataclass(frozen=True)
class MetricModel:
    """Named dimensions and measures over a source view.

    ``joined_view`` names a view with the same rows as the source plus joined columns. It is read only
    by queries that need it. Queries resolve both view names through ``views``, such as ``spark.table``.

    A field can be referenced by name or by title, such as "Average Weight (kg)". A filter is either a
    predicate on the source's columns or a mapping from dimensions to one or more allowed values.

    ``cluster_by`` names the column that determines most of the distinct measures' values. It does not
    affect results, but reduces shuffle volume when ``by_each`` runs over all dimensions.
    """

    name: str
    source: str
    dimensions: tuple[Field, ...]
    measures: tuple[Field, ...]
    joined_view: str | None = None
    cluster_by: str | None = None

    def query(
        self,
        views: ViewResolver,
        by: Sequence[str] = (),
        measures: Sequence[str] | None = None,
        where: Filter = None,
    ) -> DataFrame:
        """Aggregate the measures (all by default) grouped by ``by``, or as a grand total if ``by`` is empty."""
        dimensions = _select_fields(self.dimensions, by)
        measure_fields = _select_fields(self.measures, measures)
        df = self._rows(views, dimensions + measure_fields, where)
        return df.groupBy(*map(_field_to_column, dimensions)).agg(
            *map(_field_to_column, measure_fields)
        )

    def by_each(
        self,
        views: ViewResolver,
        by: Sequence[str] | None = None,
        measures: Sequence[str] | None = None,
        where: Filter = None,
    ) -> DataFrame:
        """Aggregate by each dimension separately, keyed by ``dimension`` and ``dimension_value``, plus a grand total."""
        dimensions = _select_fields(self.dimensions, by)
        measure_fields = _select_fields(self.measures, measures)
        grand_total = ("'total'", "CAST(NULL AS STRING)")
        grouping_sets = [
            (repr(field.name), f"CAST({field.sql} AS STRING)") for field in dimensions
        ]
        df = self._rows(views, dimensions + measure_fields, where)
        # Deduplication drops many rows for a few dimensions but hardly any for all of them, so cluster in that case.
        cluster_by = (
            self.cluster_by if set(dimensions) == set(self.dimensions) else None
        )
        return _aggregate_groups(
            df,
            ["dimension", "dimension_value"],
            grand_total,
            grouping_sets,
            measure_fields,
            cluster_by,
        )

    def rollup(
        self,
        views: ViewResolver,
        by: Sequence[str],
        measures: Sequence[str] | None = None,
        where: Filter = None,
    ) -> DataFrame:
        """Roll up the measures: grand total (``depth`` 0), by the first dimension, by the first two, and so on."""
        dimensions = _select_fields(self.dimensions, by)
        measure_fields = _select_fields(self.measures, measures)
        grand_total, *grouping_sets = [
            (
                str(depth),
                *[
                    field.sql if level < depth else "NULL"
                    for level, field in enumerate(dimensions)
                ],
            )
            for depth in range(len(dimensions) + 1)
        ]
        df = self._rows(views, dimensions + measure_fields, where)
        return _aggregate_groups(
            df,
            ["depth", *[field.name for field in dimensions]],
            grand_total,
            grouping_sets,
            measure_fields,
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the model's dimensions and measures with their definitions."""
        kinds = {"dimension": self.dimensions, "measure": self.measures}
        rows = [
            (kind, field.name, field.sql, field.comment)
            for kind, fields in kinds.items()
            for field in fields
        ]
        return spark.createDataFrame(
            rows, "kind string, name string, sql string, comment string"
        )

    def publish(self, warehouse: Warehouse) -> None:
        """Write the definition to the warehouse under the model's name, overwriting any previous version."""
        _get_definition_location(warehouse, self.name).write_text(
            json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "MetricModel":
        """Load a published model from the warehouse."""
        definition = json.loads(_get_definition_location(warehouse, name).read_text())
        fields = {
            kind: tuple(Field(**field) for field in definition[kind])
            for kind in ("dimensions", "measures")
        }
        return cls(**{**definition, **fields})

    def _rows(
        self, views: ViewResolver, query_fields: list[Field], where: Filter
    ) -> DataFrame:
        if isinstance(where, Mapping):
            filter_fields = _select_fields(self.dimensions, list(where))
            conditions = [
                _is_one_of(F.expr(field.sql), allowed)
                for field, allowed in zip(filter_fields, where.values())
            ]
        else:
            filter_fields, conditions = [], [] if where is None else [where]
        df = views(
            self.joined_view
            if any(field.joined for field in query_fields + filter_fields)
            else self.source
        )
        for condition in conditions:
            df = df.filter(condition)
        return df


def _aggregate_groups(
    df: DataFrame,
    keys: list[str],
    grand_total: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    measures: list[Field],
    cluster_by: str | None = None,
) -> DataFrame:
    """Aggregate over ``grand_total`` and each of ``grouping_sets``, all given as SQL expressions for ``keys``.

    Spark expands the input of an aggregation once per distinct measure and evaluates all other measures
    on every copy, so distinct and non-distinct measures are aggregated separately, from one materialized
    projection. A third aggregate, over zero rows, supplies the grand total when the input is empty.

    For distinct measures, each task shuffles every (group, value) pair it sees. Co-locating rows by
    ``cluster_by`` limits how many tasks see the same pair; a hot key is still split across several tasks.
    Without ``cluster_by``, rows are deduplicated before being exploded into grouping sets.
    """
    key_exprs = [
        [f"{sql} AS `{key}`" for key, sql in zip(keys, group)]
        for group in (grand_total, *grouping_sets)
    ]
    group_structs = ", ".join(f"struct({', '.join(group)})" for group in key_exprs)

    def prune_columns(source: DataFrame, fields: list[Field]) -> DataFrame:
        sql_text = " ".join(
            [group_structs, cluster_by or "", *[field.sql for field in fields]]
        ).lower()
        return source.drop(
            *[name for name in source.columns if name.lower() not in sql_text]
        )

    def prepare_distinct_input(source: DataFrame, fields: list[Field]) -> DataFrame:
        if cluster_by is None:
            return prune_columns(source, fields).distinct()
        # Spark splits a skewed partition only if no later step relies on the partitioning; none groups by this hash.
        return source.withColumn("_cluster", F.hash(cluster_by)).hint(
            "rebalance", "_cluster"
        )

    distinct_flags = sorted({field.distinct for field in measures})
    df = (
        materialize(prune_columns(df, measures), "metric-source")
        if len(distinct_flags) > 1
        else df
    )
    aggregates = [
        df.limit(0).agg(*map(_field_to_column, measures)).selectExpr(*key_exprs[0], "*")
    ]
    for is_distinct in distinct_flags:
        measure_subset = [field for field in measures if field.distinct == is_distinct]
        source = prepare_distinct_input(df, measure_subset) if is_distinct else df
        exploded = source.withColumn(
            "_group", F.expr(f"explode(array({group_structs}))")
        )
        grouped = exploded.groupBy(*[F.col("_group")[key].alias(key) for key in keys])
        aggregates.append(
            grouped.agg(
                *map(_field_to_column, measure_subset),
                F.lit(is_distinct).alias("_distinct"),
            )
        )
    merge_exprs = [
        f"max_by(`{field.name}`, _distinct <=> {field.distinct}) AS `{field.name}`"
        for field in measures
    ]
    return union_all(aggregates).groupBy(*keys).agg(*map(F.expr, merge_exprs))


def _select_fields(fields: Sequence[Field], names: Sequence[str] | None) -> list[Field]:
    available = {field.name: field for field in fields}
    requested = (
        list(available)
        if names is None
        else [name if name in available else _to_snake_case(name) for name in names]
    )
    if unknown := [name for name in requested if name not in available]:
        raise ValueError(f"Unknown fields {unknown}; choose from {list(available)}")
    return [available[name] for name in requested]


def _to_snake_case(title: str) -> str:
    return "_".join(re.findall(r"\w+", title.lower()))


def _field_to_column(field: Field) -> Column:
    return F.expr(f"{field.sql} AS `{field.name}`")


def _is_one_of(value: Column, allowed: object) -> Column:
    choices = list(allowed) if isinstance(allowed, list | tuple | set) else [allowed]
    return (
        value.isin(choices) | value.isNull() if None in choices else value.isin(choices)
    )


def _get_definition_location(warehouse: Warehouse, name: str) -> Location:
    return Location(warehouse.spark, f"{warehouse.path(name)}/model.json")
