"""Tests for file-defined metrics: measure and metric types, validation, and parity with the built-in metrics."""

import json
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from branchtally.clock import DEFAULT_RUN_DATE
from branchtally.jobs.build import build
from branchtally.plans.warehouse import TableCatalog
from branchtally.serving.metric_files import evaluate_from_files
from branchtally.serving.metrics import MetricRequest, evaluate_metrics
from branchtally.serving.semantics import ENTITIES, METRICS, AggregateMetric
from tests.tables import create_df, collect_sorted_rows, utc

SHOP_MODELS = """
semantic_models:
  - name: shops
    model: ref('shops')
    entities: [{name: shop, type: primary, expr: id}]
    dimensions: [{name: town, type: categorical, expr: upper(town)}]
  - name: sales
    model: sales
    defaults: {agg_time_dimension: sold}
    entities: [{name: shop, type: foreign, expr: shop_id}]
    dimensions: [{name: sold, type: time, expr: sold_at}, {name: buyer, type: categorical}]
    measures:
      - {name: takings, agg: sum, expr: price}
      - {name: mean_price, agg: average, expr: price}
      - {name: top_price, agg: max, expr: price}
      - {name: people, agg: count_distinct, expr: buyer}
"""
SHOP_METRICS = """
metrics:
  - {name: revenue, type: simple, type_params: {measure: takings}}
  - {name: from_ann, type: simple, type_params: {measure: {name: takings}}, filter: "buyer = 'Ann'"}
  - {name: average, type: simple, type_params: {measure: mean_price}}
  - {name: dearest, type: simple, type_params: {measure: top_price}}
  - {name: buyers, type: simple, type_params: {measure: people}}
  - {name: per_buyer, type: ratio, type_params: {numerator: from_others, denominator: buyers}}
  - name: from_others
    type: derived
    type_params: {expr: revenue - zeroifnull(known), metrics: [revenue, {name: from_ann, alias: known}]}
"""


@pytest.fixture
def ask(spark, tmp_path):
    january = utc("2026-01-31 23:00")
    february = utc("2026-02-01")
    sales = [
        (1, "Ann", 1, january),
        (2, "Ann", 2, january),
        (2, "Bo", 7, february),
        (9, "Cy", 5, january),
    ]
    tables = {
        "sales": create_df(
            spark,
            "shop_id long, buyer string, price decimal(14,2), sold_at timestamp",
            [
                (shop_id, buyer, Decimal(price), sold_at)
                for shop_id, buyer, price, sold_at in sales
            ],
        )
    }

    def evaluate_request(
        request, old_text="", new_text="", shops=((1, "aston"), (2, "Aston"))
    ):
        tables["shops"] = create_df(spark, "id long, town string", shops)
        files = [tmp_path / "metrics.yml", tmp_path / "models.yml"]
        for file, text in zip(files, (SHOP_METRICS, SHOP_MODELS)):
            file.write_text(text.replace(old_text, new_text))
        return evaluate_from_files(
            SimpleNamespace(spark=spark, read=tables.__getitem__), files, request
        )

    return evaluate_request


def test_each_metric_type_returns_expected_values(ask):
    names = [
        "revenue",
        "from_ann",
        "average",
        "dearest",
        "buyers",
        "from_others",
        "per_buyer",
    ]
    assert collect_sorted_rows(
        ask(MetricRequest(names, by=["shop__town"], unlinked="?"))
    ) == [
        ("?", 5, None, 5, 5, 1, 5, 5),
        ("ASTON", 10, 3, 10 / 3, 7, 2, 7, 3.5),
    ]
    monthly = MetricRequest(
        ["per_buyer"],
        grain="month",
        where={"shop__town": "ASTON"},
        last_day=date(2026, 2, 1),
    )
    assert collect_sorted_rows(ask(monthly)) == [
        (date(2026, 1, 1), 0),
        (date(2026, 2, 1), 7),
    ]


def test_duplicate_join_key_raises_instead_of_fanning_out(ask):
    with pytest.raises(Exception, match="shops has several rows for the shop 1"):
        ask(
            MetricRequest(["revenue"], by=["shop__town"]), shops=[(1, "a"), (1, "b")]
        ).collect()


@pytest.mark.parametrize(
    "request_, complaint",
    [
        (MetricRequest(["total_claim_amount"]), "unknown metric"),
        (MetricRequest(["revenue"], by=["price"]), "cannot be reached"),
        (MetricRequest(["revenue"], where={"owner__name": "Ann"}), "cannot be reached"),
    ],
)
def test_rejects_undeclared_metrics_and_dimensions(ask, request_, complaint):
    with pytest.raises(ValueError, match=complaint):
        ask(request_)


@pytest.mark.parametrize(
    "sound, flawed, complaint",
    [
        ("measure: people", "measure: persons", "undeclared measure 'persons'"),
        ("denominator: buyers", "denominator: guests", "undeclared metric 'guests'"),
        ("metrics: [revenue,", "metrics: [per_buyer,", "defined by itself"),
        ("zeroifnull(known)", "from_ann", "from_ann"),
        ("alias: known", "offset_window: 1 month", "only by name and alias"),
        ("buyer = ", "price = ", "price"),
        ("name: dearest", "name: average", "declared twice"),
        ("type: ratio", "type: cumulative", "simple, ratio or derived"),
        ("agg: max", "agg: median", "an agg of"),
        ("model: sales", "model: orders", "unknown table 'orders'"),
        ("expr: sold_at", "expr: bought_at", "bought_at"),
        ("agg_time_dimension: sold", "agg_time_dimension: buyer", "time dimensions"),
    ],
)
def test_rejects_invalid_definition_files(ask, sound, flawed, complaint):
    with pytest.raises(ValueError, match=complaint):
        ask(MetricRequest(["revenue"]), sound, flawed)


def test_file_defined_metrics_match_built_in_metrics(awkward, store, tmp_path):
    def build_model_config(entity):
        keys = {entity.name: ("primary", entity.key)} | {
            name: ("foreign", key) for name, key in entity.links.items()
        }
        aggregates = [
            metric
            for metric in METRICS.values()
            if isinstance(metric, AggregateMetric) and metric.entity is entity
        ]
        return {
            "model": f"ref('{entity.model}')",
            "defaults": {"agg_time_dimension": entity.time},
            "entities": [
                {"name": name, "type": key_type, "expr": key}
                for name, (key_type, key) in keys.items()
            ],
            "dimensions": [
                {"name": entity.time, "type": "time"},
                *({"name": name} for name in entity.dimensions),
            ],
            "measures": [
                {
                    "name": metric.name,
                    "agg": "sum" if metric.column else "count",
                    "expr": metric.column or entity.key,
                }
                for metric in aggregates
            ],
        }

    def build_metric_config(metric):
        if isinstance(metric, AggregateMetric):
            return {
                "name": metric.name,
                "type": "simple",
                "type_params": {"measure": metric.name},
            }
        operands = [metric.numerator.name, metric.denominator.name]
        formula = {
            "expr": "{} / nullif({}, 0)".format(*operands),
            "metrics": [{"name": name} for name in operands],
        }
        return {"name": metric.name, "type": "derived", "type_params": formula}

    file = tmp_path / "all.yml"
    warehouse = build(awkward, store, DEFAULT_RUN_DATE)
    models = [
        build_model_config(entity) for entity in ENTITIES.values() if not entity.only
    ]
    file.write_text(
        json.dumps(
            {
                "semantic_models": models,
                "metrics": list(map(build_metric_config, METRICS.values())),
            }
        )
    )
    join_request = MetricRequest(
        ["fct_repayment_to_disbursement_ratio"],
        ["branch__city", "loan__customer__match_method"],
    )
    for request in (MetricRequest(list(METRICS), grain="quarter"), join_request):
        actual_df = evaluate_from_files(TableCatalog(warehouse), [file], request)
        expected_df = evaluate_metrics(warehouse, request)
        assert (
            actual_df.dtypes == expected_df.dtypes
            and collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
        )
