"""Serving views for dashboards. Their SQL is generated from the metric definitions, so the two cannot drift."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from branchtally.functions.amounts import TOTAL_TYPE, sum_or_zero
from branchtally.plans.mart import MONEY_MEASURES, MONTH
from branchtally.serving import semantics
from branchtally.serving.semantics import Metric, RatioMetric
from branchtally.sources.catalog import create_view, qualify_name

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class View:
    """A named SQL query with a ``{source}`` placeholder for its source table."""

    name: str
    query: str
    kind: str = "view"

    def over(self, source_df: DataFrame) -> DataFrame:
        """Run the view's query against a DataFrame without publishing the view."""
        return source_df.sparkSession.sql(self.query, source=source_df)


def build_metric_view(
    name: str, group_by: Sequence[str], metrics: Sequence[Metric], where: str = "TRUE"
) -> View:
    """Build a view of mart metrics grouped by the given mart columns."""
    keys_sql = ", ".join(group_by)
    metrics_sql = ", ".join(
        f"{_aggregate_sql(metric)} AS {metric.name}" for metric in metrics
    )
    return View(
        name,
        f"SELECT {keys_sql}, {metrics_sql} FROM {{source}} WHERE {where} GROUP BY {keys_sql}",
    )


def _aggregate_sql(metric: Metric) -> str:
    if isinstance(metric, RatioMetric):
        numerator = _aggregate_sql(metric.numerator)
        denominator = _aggregate_sql(metric.denominator)
        return f"try_divide(double({numerator}), double({denominator}))"
    return (
        f"CAST(sum({metric.column}) AS {TOTAL_TYPE if metric.is_money else 'bigint'})"
    )


KPI_BASE = build_metric_view(
    "branch_monthly_kpi_base", [MONTH, "branch_id"], semantics.MART_METRICS
)

EXECUTIVE_TREND = build_metric_view(
    "executive_monthly_trend",
    [MONTH],
    [
        semantics.TOTAL_DISBURSED,
        semantics.TOTAL_REPAID,
        semantics.TOTAL_CLAIMED,
        semantics.CROSS_SELL_CUSTOMER_COUNT,
        semantics.COVERAGE_RATIO,
        semantics.CLAIM_RATIO,
        semantics.AVERAGE_LOAN,
    ],
)

RISK_WATCHLIST = build_metric_view(
    "branch_risk_watchlist",
    [MONTH, "branch_id"],
    [semantics.TOTAL_CLAIMED, semantics.TOTAL_DISBURSED, semantics.CLAIM_RATIO],
    where=f"{semantics.TOTAL_DISBURSED.column} > 0",
)

SERVING_VIEWS = (KPI_BASE, EXECUTIVE_TREND, RISK_WATCHLIST)


def publish_views(
    spark: SparkSession,
    source_table: str,
    views: Sequence[View] = SERVING_VIEWS,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Create or replace the views over the catalog table ``source_table``, and return them by name.

    The views reference the table by name, so they reflect later updates. They are permanent if ``database`` is given
    and temporary otherwise. An invalid definition raises ``ValueError`` before any view is created or replaced.
    """
    if not source_table or not views:
        raise ValueError("publishing needs a source table and at least one view")
    for view in views:
        if (
            not _IDENTIFIER_PATTERN.fullmatch(view.name or "")
            or not (view.query or "").strip()
        ):
            raise ValueError(f"a view needs a plain name and a query: {view}")
        if view.kind != "view":
            raise ValueError(
                f"{view.name} is declared as a {view.kind}; only views can be published"
            )
    for view in views:
        create_view(
            spark, view.name, view.query.replace("{source}", source_table), database
        )
    return {view.name: spark.table(qualify_name(view.name, database)) for view in views}


def reconcile_totals(mart_df: DataFrame, database: str | None = None) -> DataFrame:
    """Reconcile the mart's monetary totals against the published executive trend view.

    A measure passes if all serving views exist and the totals are exactly equal. If the trend view is missing,
    ``served_total`` is null.
    """
    spark = mart_df.sparkSession
    existing_views = [
        view
        for view in SERVING_VIEWS
        if spark.catalog.tableExists(qualify_name(view.name, database))
    ]

    def sum_measures(df: DataFrame, prefix: str, value_column: str) -> DataFrame:
        sums_df = df.agg(
            *(
                sum_or_zero(prefix + measure).alias(measure)
                for measure in MONEY_MEASURES
            )
        )
        return sums_df.unpivot([], list(MONEY_MEASURES), "measure", value_column)

    totals_df = sum_measures(mart_df, "", "mart_total").withColumn(
        "served_total", lit(None).cast(TOTAL_TYPE)
    )
    if EXECUTIVE_TREND in existing_views:
        served_df = sum_measures(
            spark.table(qualify_name(EXECUTIVE_TREND.name, database)),
            "total_",
            "served_total",
        )
        totals_df = totals_df.unionByName(served_df, allowMissingColumns=True)
    totals_match = col("mart_total").eqNullSafe(col("served_total"))
    return (
        totals_df.groupBy("measure")
        .agg(
            F.max("mart_total").alias("mart_total"),
            F.max("served_total").alias("served_total"),
        )
        .withColumns(
            {
                "views_found": lit(len(existing_views)),
                "passed": totals_match & (len(existing_views) == len(SERVING_VIEWS)),
            }
        )
    )
