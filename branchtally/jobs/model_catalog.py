"""Register the twenty models as catalog views, such as ``marts.dim_customer``, for sessions without this library.

Each view is a single scan of one catalog table. Fact tables are partitioned by month, and filtering on a fact's date key
prunes the other partitions. The ``by_month`` schema exposes the facts with their partition column, ``month_start_date``.
Filters on that column are resolved in the catalog, which also avoids listing files in the other partitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from branchtally.jobs.layout import FACT_LAYOUTS
from branchtally.operators.frames import union_by_name
from branchtally.plans.identity import RESOLVED_COLUMNS
from branchtally.plans.mart import MONTH
from branchtally.plans.staging import staged_expressions
from branchtally.plans.warehouse import FACTS, LAYER_BY_MODEL, STAGING_SPECS
from branchtally.session import map_concurrently
from branchtally.sources.catalog import ViewName, register_external_table, swap_views
from branchtally.sources.files import FileTableSource
from branchtally.sources.store import StoreSnapshot

MONTHLY_SCHEMA = "by_month"


def register_models(
    landing: FileTableSource,
    snapshot: StoreSnapshot,
    models: Iterable[str] = tuple(LAYER_BY_MODEL),
) -> None:
    """Point the model views at a committed build. Either all views are updated or, on failure, none are.

    Committed files are immutable, so the views return stable results.
    """
    model_views = map_concurrently(
        snapshot.spark,
        lambda model: _build_view_queries(landing, snapshot, model),
        models,
    )
    swap_views(
        snapshot.spark,
        {name: query for views in model_views for name, query in views.items()},
    )


def list_model_columns(spark: SparkSession) -> DataFrame:
    """Return the data type, row count and null count for each column of each registered model, using plain SQL."""

    def profile_columns(model: str) -> DataFrame:
        layer = LAYER_BY_MODEL[model]
        df = spark.table(f"{layer}.{model}")
        stack_args = ", ".join(
            f"'{name}', '{dtype}', count(*), count_if({name} IS NULL)"
            for name, dtype in df.dtypes
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, row_count, null_rows)"
        return df.selectExpr(f"'{layer}' AS layer", f"'{model}' AS model", stack_expr)

    return union_by_name(map_concurrently(spark, profile_columns, LAYER_BY_MODEL))


def _build_view_queries(
    landing: FileTableSource, snapshot: StoreSnapshot, model: str
) -> dict[ViewName, str]:
    view = ViewName(LAYER_BY_MODEL[model], model)
    if model in snapshot:
        query = register_external_table(snapshot, model)
        monthly_view = ViewName(MONTHLY_SCHEMA, model)
        if model not in FACTS:
            return {view: query}
        if MONTH in snapshot.read(model).columns:
            return {
                view: _with_date_key_pruning(snapshot, model, query),
                monthly_view: query,
            }
        # Both views read the same table, so they stay in sync even if the fact was written unpartitioned.
        month_expr = f"trunc(to_date(string({FACT_LAYOUTS[model].date_key}), 'yyyyMMdd'), 'month')"
        return {
            view: query,
            monthly_view: f"SELECT *, {month_expr} AS {MONTH} FROM ({query})",
        }
    if model in STAGING_SPECS:
        spec = STAGING_SPECS[model]
        return {
            view: f"SELECT {', '.join(staged_expressions(spec))} FROM ({register_external_table(landing, spec.name)})"
        }
    if model == "identity_resolution":
        return {
            view: f"SELECT {', '.join(RESOLVED_COLUMNS)} FROM ({register_external_table(snapshot, 'customer_360')})"
        }
    raise ValueError(f"{model} has not been built")


def _with_date_key_pruning(snapshot: StoreSnapshot, fact: str, query: str) -> str:
    """Return a query that hides a fact's partition column but still prunes partitions on date key filters.

    Spark cannot derive the month from a date key. It does propagate a filter on the key across a join and then apply
    dynamic partition pruning, so the fact is semi-joined to a list of all its dates. The join drops no rows.
    """
    months = sorted(date.fromisoformat(month) for _, month in snapshot.partitions(fact))
    if not months:
        return f"SELECT * EXCEPT ({MONTH}) FROM ({query})"
    day_expr = f"date_add(DATE '{months[0]}', int(id))"
    num_days = (months[-1] - months[0]).days + 31
    return f"""
        SELECT * EXCEPT ({MONTH}) FROM ({query})
        LEFT SEMI JOIN (
            SELECT year(day) * 10000 + month(day) * 100 + day(day) AS day_key, trunc(day, 'month') AS day_month
            FROM (SELECT {day_expr} AS day FROM range(0, {num_days}, 1, 1))
        ) ON {FACT_LAYOUTS[fact].date_key} = day_key AND {MONTH} = day_month"""
