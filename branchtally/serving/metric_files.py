"""Load semantic models and metrics for arbitrary tables from YAML. See ``docs/declarations.md`` for the format."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from branchtally.functions.dates import GRAINS
from branchtally.serving.metrics import MetricRequest, evaluate_metrics
from branchtally.serving.semantics import (
    Entity,
    DerivedMetric,
    Metric,
    RatioMetric,
    SemanticLayer,
    AggregateMetric,
    get_base_aggregates,
)
from branchtally.sources.files import TableSource
from branchtally.sources.yaml_files import (
    entries,
    validate_identifier,
    read_mapping,
    table_name,
)

COLLECTION_METRICS_PATH = Path(__file__).with_name("collection_metrics.yml")

AGGREGATES = ("sum", "count", "count_distinct", "min", "max", "average")


def evaluate_from_files(
    tables: TableSource, paths: Iterable[str | Path], request: MetricRequest
) -> DataFrame:
    """Evaluate a metric request using only the definitions in the given files.

    Undefined or unreachable references and invalid SQL raise ``ValueError`` before any rows are read. If a join
    target has duplicate keys, the job fails at runtime instead of double-counting rows.
    """
    try:
        return evaluate_metrics(
            tables, replace(request, layer=load_semantic_layer(tables, paths))
        )
    except AnalysisException as error:
        raise ValueError(
            f"a declared expression cannot be evaluated: {error.getMessage()}"
        ) from error


def load_semantic_layer(
    tables: TableSource, paths: Iterable[str | Path]
) -> SemanticLayer:
    """Load entities and metrics from YAML files, resolving references across files."""
    documents = [read_mapping(path) for path in paths]
    models = [
        model
        for document in documents
        for model in entries(document, "semantic_models")
    ]
    metric_specs = [
        metric for document in documents for metric in entries(document, "metrics")
    ]
    models_by_entity = _index_by_name(
        ((_get_primary_entity(model)["name"], model) for model in models), "an entity"
    )
    join_targets = {
        name
        for name, model in models_by_entity.items()
        if _get_primary_entity(model).get("type") == "primary"
    }
    entities = {
        name: _parse_entity(name, model, join_targets)
        for name, model in models_by_entity.items()
    }
    aggregates = (
        agg
        for name, model in models_by_entity.items()
        for agg in _parse_measures(tables, entities[name], model)
    )
    measures = _index_by_name(((agg.name, agg) for agg in aggregates), "a measure")
    metrics = _index_by_name(
        ((metric.get("name"), metric) for metric in metric_specs), "a metric"
    )
    layer = SemanticLayer(
        entities, {name: _resolve_metric(name, metrics, measures) for name in metrics}
    )
    for metric in layer.metrics.values():
        _validate_metric_sql(tables, metric)
    return layer


def _validate_metric_sql(tables: TableSource, metric: Metric) -> None:
    """Run a metric's SQL through the Spark analyzer so errors surface even if the metric is never requested."""
    if isinstance(metric, DerivedMetric):
        tables.spark.range(0).selectExpr(
            *(f"NULL AS {alias}" for alias in metric.inputs)
        ).selectExpr(metric.sql)
    for agg in get_base_aggregates(metric):
        if agg.where:
            agg.entity.rows(tables).selectExpr(agg.where)


def _index_by_name(pairs: Iterable[tuple], role: str) -> dict:
    by_name = {}
    for name, value in pairs:
        if validate_identifier(name, role) in by_name:
            raise ValueError(f"{name} is declared twice as {role}")
        by_name[name] = value
    return by_name


def _get_primary_entity(model: dict) -> dict:
    """Return the model's primary entity. A model without one uses its own name and cannot be a join target."""
    primary = [
        entity
        for entity in entries(model, "entities")
        if entity.get("type") == "primary"
    ]
    if primary[1:]:
        raise ValueError(f"{model.get('name')} has more than one primary entity")
    return {"name": model.get("name")} | (primary[0] if primary else {})


def _parse_entity(name: str, model: dict, join_targets: set[str]) -> Entity:
    keys = entries(model, "entities")
    dimensions = entries(model, "dimensions")
    attributes = _index_by_name(
        ((entry.get("name"), entry) for entry in (*keys, *dimensions)),
        f"an attribute of {name}",
    )
    time_dimension = (model.get("defaults") or {}).get("agg_time_dimension")
    if (time_dimension or model.get("measures")) and attributes.get(
        time_dimension, {}
    ).get("type") != "time":
        raise ValueError(
            f"{name} needs one of its time dimensions as defaults.agg_time_dimension"
        )
    grain = (attributes.get(time_dimension, {}).get("type_params") or {}).get(
        "time_granularity", "day"
    )
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    columns = attributes | {
        _measure_column_name(measure): measure for measure in entries(model, "measures")
    }
    return Entity(
        name,
        model=table_name(model.get("model")),
        key=name,
        time=time_dimension,
        dimensions=tuple(attributes),
        links={
            key["name"]: key["name"]
            for key in keys
            if key["name"] in join_targets - {name}
        },
        finest_grain=grain,
        expressions={
            column: str(entry.get("expr", entry["name"]))
            for column, entry in columns.items()
        },
    )


def _measure_column_name(measure: dict) -> str:
    return f"_measure_{validate_identifier(measure.get('name'), 'a measure')}"


def _parse_measures(
    tables: TableSource, entity: Entity, model: dict
) -> Iterator[AggregateMetric]:
    try:
        schema = entity.rows(tables).schema
    except KeyError as error:
        raise ValueError(f"unknown table {entity.model!r}") from error
    for measure in entries(model, "measures"):
        name = measure["name"]
        if measure.get("agg") not in AGGREGATES or measure.keys() - {
            "name",
            "agg",
            "expr",
            "description",
            "label",
        }:
            raise ValueError(
                f"the measure {name} takes only an expr and an agg of {', '.join(AGGREGATES)}"
            )
        data_type = schema[_measure_column_name(measure)].dataType
        is_money = (
            isinstance(data_type, DecimalType)
            and data_type.scale == 2
            and data_type.precision <= 24
        )
        yield AggregateMetric(
            name, entity, _measure_column_name(measure), is_money, measure["agg"]
        )


def _resolve_metric(
    name: str,
    metric_specs: Mapping[str, dict],
    measures: Mapping[str, AggregateMetric],
    ancestors: tuple = (),
) -> Metric:
    """Recursively resolve a metric to its measures. ``ancestors`` tracks the resolution path to detect cycles."""
    if name not in metric_specs:
        raise ValueError(f"{ancestors[-1]} uses the undeclared metric {name!r}")
    if name in ancestors:
        raise ValueError(f"{name} is defined by itself")

    def resolve_input(reference: object) -> tuple[str, Metric]:
        input_name, alias = _parse_reference(reference, name)
        return alias, _resolve_metric(
            input_name, metric_specs, measures, (*ancestors, name)
        )

    where = metric_specs[name].get("filter")
    match metric_specs[name].get("type"), metric_specs[name].get("type_params"):
        case "simple", {"measure": reference, **others} if not others:
            measure_name, _ = _parse_reference(reference, name)
            if measure_name not in measures:
                raise ValueError(f"{name} uses the undeclared measure {measure_name!r}")
            metric = replace(measures[measure_name], name=name, where=where)
            if metric.aggregate != "average":
                return metric
            return RatioMetric(
                name,
                *(
                    replace(metric, name=f"_{agg}_{name}", aggregate=agg)
                    for agg in ("sum", "count")
                ),
            )
        case "ratio", {
            "numerator": numerator,
            "denominator": denominator,
            **others,
        } if not (others or where):
            return RatioMetric(
                name, resolve_input(numerator)[1], resolve_input(denominator)[1]
            )
        case "derived", {
            "expr": str(formula),
            "metrics": [_, *_] as inputs,
            **others,
        } if not (others or where):
            return DerivedMetric(
                name,
                formula,
                _index_by_name(map(resolve_input, inputs), f"an input of {name}"),
            )
    raise ValueError(
        f"{name} must be a simple, ratio or derived metric, and only a simple one can have a filter"
    )


def _parse_reference(reference: object, parent_name: str) -> tuple[str, str]:
    """Parse a measure or metric reference into ``(name, alias)``. The alias defaults to the name."""
    match reference:
        case str(name):
            return name, name
        case {"name": str(name), **others} if others.keys() <= {"alias"}:
            return name, others.get("alias", name)
    raise ValueError(
        f"{parent_name} can refer to its inputs only by name and alias, not by {reference!r}"
    )
