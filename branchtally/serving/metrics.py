"""Evaluate declared metrics by dimensions, linked entities, time grain and filters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DateType, TimestampType

from branchtally.functions.amounts import safe_ratio, total
from branchtally.functions.dates import GRAINS, period_start, utc_date
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.plans.mart import MONTH
from branchtally.serving.semantics import (
    DEFAULT_SEMANTIC_LAYER,
    Entity,
    DerivedMetric,
    Metric,
    RatioMetric,
    SemanticLayer,
    AggregateMetric,
    get_base_aggregates,
)
from branchtally.sources.files import TableSource

PERIOD_COLUMN = "period_start"


@dataclass(frozen=True)
class MetricRequest:
    """A metric query: the metrics to compute, with their grouping and filters.

    An attribute is a dimension of the metric's own entity (``loan_status``) or of a linked entity
    (``branch__city``, ``loan__customer__match_method``). A date accepts a grain suffix: ``coverage_end_date__year``.

    Attributes:
        metrics: Declared metric names, or ``Metric`` objects such as ``AggregateMetric`` and ``RatioMetric``.
        by: Attributes to group by. Each must be reachable from every metric.
        grain: If set, also group by ``period_start``, derived from each entity's own time column.
        where: Filters by attribute: a required value, a list of values, or a predicate on the column.
        first_day, last_day: Inclusive bounds on each entity's own time column.
        unlinked: Fill value for null string grouping keys, such as those left by an unmatched join.
        layer: The semantic layer used to resolve names.
    """

    metrics: Sequence[str | Metric]
    by: Sequence[str] = ()
    grain: str | None = None
    where: Mapping[str, Any] = field(default_factory=dict)
    first_day: date | None = None
    last_day: date | None = None
    unlinked: str | None = None
    layer: SemanticLayer = DEFAULT_SEMANTIC_LAYER

    def resolved_metrics(self) -> list[Metric]:
        if not self.metrics:
            raise ValueError("a request needs at least one metric")
        return [_lookup_metric(metric, self.layer.metrics) for metric in self.metrics]

    def totals_by_entity(self) -> dict[Entity, dict[str, AggregateMetric]]:
        """Return the base aggregates of the requested metrics, keyed by entity and then by name."""
        aggregates: dict[Entity, dict[str, AggregateMetric]] = {}
        for metric in self.resolved_metrics():
            for agg in get_base_aggregates(metric):
                aggregates.setdefault(agg.entity, {})[agg.name] = agg
        return aggregates


def evaluate_metrics(tables: TableSource, request: MetricRequest) -> DataFrame:
    """Return one row per group: ``period_start`` if a grain is set, the attributes, then the metrics.

    Each base aggregate is computed over its own entity, and the results are unioned rather than joined to avoid
    fan-out. An aggregate is null for groups in which its entity has no rows, except a distinct count, which is 0.
    """
    keys = [*([PERIOD_COLUMN] if request.grain else []), *request.by]
    by_entity = request.totals_by_entity()
    partials_df = union_by_name(
        _compute_partial_aggregates(
            tables, entity, list(aggregates.values()), request
        ).select(*keys, *aggregates)
        for entity, aggregates in by_entity.items()
    )
    if request.unlinked is not None:
        partials_df = partials_df.fillna(request.unlinked, keys)
    rollup_exprs = (
        build_rollup_expr(agg).alias(name)
        for aggregates in by_entity.values()
        for name, agg in aggregates.items()
    )
    result_df = reduce(
        _add_metric_column,
        request.resolved_metrics(),
        partials_df.groupBy(*keys).agg(*rollup_exprs),
    )
    return result_df.select(
        *keys, *(metric.name for metric in request.resolved_metrics())
    )


def build_rollup_expr(metric: AggregateMetric | RatioMetric) -> Column:
    """Build the expression that rolls up a metric from partial aggregate columns named after its base aggregates."""
    if isinstance(metric, RatioMetric):
        return safe_ratio(
            build_rollup_expr(metric.numerator), build_rollup_expr(metric.denominator)
        )
    if metric.aggregate in ("count_distinct", "min", "max"):
        return getattr(F, metric.aggregate)(metric.name)
    return (
        total(metric.name)
        if metric.is_money and metric.aggregate == "sum"
        else F.sum(metric.name)
    )


def _add_metric_column(rows: DataFrame, metric: Metric) -> DataFrame:
    """Add a metric's column after recursively adding its inputs. ``rows`` must contain all base aggregates."""
    if metric.name in rows.columns:
        return rows
    if isinstance(metric, RatioMetric):
        operands = metric.numerator, metric.denominator
        return reduce(_add_metric_column, operands, rows).withColumn(
            metric.name, safe_ratio(*(col(m.name) for m in operands))
        )
    return _add_formula_column(
        reduce(_add_metric_column, metric.inputs.values(), rows), metric
    )


def _add_formula_column(rows: DataFrame, derived_metric: DerivedMetric) -> DataFrame:
    """Add a derived metric's column, evaluating its SQL with only its declared inputs in scope."""
    has_division = "/" in derived_metric.sql or "divide" in derived_metric.sql.lower()
    input_columns = (
        (
            col(input_metric.name).cast("double")
            if has_division
            else col(input_metric.name)
        ).alias(alias)
        for alias, input_metric in derived_metric.inputs.items()
    )
    scoped_df = rows.select(struct("*").alias("_row"), *input_columns)
    return scoped_df.select(
        "_row", expr(derived_metric.sql).alias(derived_metric.name)
    ).select("_row.*", derived_metric.name)


def _lookup_metric(metric: str | Metric, metrics: Mapping[str, Metric]) -> Metric:
    if isinstance(metric, str) and metric not in metrics:
        raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(metrics)}")
    return metrics[metric] if isinstance(metric, str) else metric


def _compute_partial_aggregates(
    tables: TableSource,
    entity: Entity,
    aggregates: Sequence[AggregateMetric],
    request: MetricRequest,
) -> DataFrame:
    """Compute an entity's partial aggregates by the requested attributes, pre-aggregating by join key before any join.

    Distinct counts are not additive, so their values remain grouping keys until the final rollup.
    """
    rows = _filter_time_range(entity.rows(tables), entity, request)
    paths = {
        attribute: attribute.split("__") for attribute in (*request.by, *request.where)
    }
    group_columns, apply_joins = _plan_attribute_joins(
        tables, request.layer, entity, rows, paths
    )
    if request.grain:
        group_columns.append(
            period_start(_to_date_column(rows, entity.time), request.grain).alias(
                PERIOD_COLUMN
            )
        )
        if GRAINS.index(request.grain) < GRAINS.index(entity.finest_grain):
            raise ValueError(
                f"{entity.name} is kept by {entity.finest_grain}, not by {request.grain}"
            )
    agg_exprs = [count("*").alias("_rows")]
    for agg in aggregates:
        value = col(agg.column) if agg.column else lit(1)
        value = value if agg.where is None else when(expr(agg.where), value)
        if agg.aggregate == "count_distinct":
            group_columns.append(value.alias(agg.name))
        else:
            agg_exprs.append(getattr(F, agg.aggregate)(value).alias(agg.name))
    partials_df = apply_joins(rows.groupBy(*group_columns).agg(*agg_exprs))
    for attribute, filter_value in request.where.items():
        partials_df = partials_df.where(
            _build_filter_condition(col(attribute), filter_value)
        )
    return partials_df


def _filter_time_range(
    rows: DataFrame, entity: Entity, request: MetricRequest
) -> DataFrame:
    """Filter to the requested date range, also bounding the month column of stored facts for partition pruning."""
    if not (request.first_day or request.last_day):
        return rows
    first_day = request.first_day or date.min
    last_day = request.last_day or date.max
    if MONTH in rows.columns and not entity.expressions:
        rows = rows.where(
            col(MONTH).between(str(first_day.replace(day=1)), str(last_day))
        )
    return rows.where(
        _to_date_column(rows, entity.time).between(str(first_day), str(last_day))
    )


def _plan_attribute_joins(
    tables: TableSource,
    layer: SemanticLayer,
    entity: Entity,
    rows: DataFrame,
    paths: Mapping[str, Sequence[str]],
) -> tuple[list[Column], Callable[[DataFrame], DataFrame]]:
    """Return the columns to select from an entity's rows and a function that joins in its linked attributes."""
    columns = []
    paths_by_link: dict[str, dict[str, Sequence[str]]] = defaultdict(dict)
    for attribute, path in paths.items():
        head, *rest = path[1:] if path[0] == entity.name and path[1:] else path
        if head in entity.links and rest:
            paths_by_link[head][attribute] = rest
        elif head in entity.attributes and len(rest) <= 1:
            columns.append(
                (
                    period_start(_to_date_column(rows, head), *rest)
                    if rest
                    else col(head)
                ).alias(attribute)
            )
        else:
            raise ValueError(f"{attribute!r} cannot be reached from {entity.name}")
    columns += [col(entity.links[link]).alias(f"_{link}") for link in paths_by_link]

    def apply_joins(df: DataFrame) -> DataFrame:
        for link, target_paths in paths_by_link.items():
            target = layer.entities[link]
            target_df = target.rows(tables)
            target_columns, apply_target_joins = _plan_attribute_joins(
                tables, layer, target, target_df, target_paths
            )
            lookup_df = target_df.select(
                col(target.key).alias(f"_{link}"), *target_columns
            )
            lookup_df = apply_target_joins(
                _enforce_unique_key(lookup_df, target)
                if target.expressions
                else lookup_df
            )
            df = lookup_join(df, lookup_df, f"_{link}", "left").drop(f"_{link}")
        return df

    return columns, apply_joins


def _enforce_unique_key(lookup_df: DataFrame, target: Entity) -> DataFrame:
    """Fail the job if a user-declared table has duplicate keys. Built-in models have their own uniqueness tests."""
    key, *value_columns = lookup_df.columns
    error_message = concat(
        lit(f"{target.model} has several rows for the {target.name} "),
        col(key).cast("string"),
    )
    agg_exprs = (
        when(count("*") > 1, raise_error(error_message))
        .otherwise(F.max(name))
        .alias(name)
        for name in value_columns
    )
    return lookup_df.dropna(subset=key).groupBy(key).agg(*agg_exprs)


def _to_date_column(rows: DataFrame, column: str) -> Column:
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, (DateType, TimestampType)):
        raise ValueError(f"{column} is not a date, so it has no grain")
    return utc_date(column) if isinstance(data_type, TimestampType) else col(column)


def _build_filter_condition(attribute: Column, filter_value: Any) -> Column:
    if callable(filter_value):
        return filter_value(attribute)
    if isinstance(filter_value, (list, tuple, set, frozenset)):
        return attribute.isin(*filter_value)
    return attribute.eqNullSafe(filter_value)
