"""Views, reports and metric requests as named queries over a folder of landing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from branchtally.clock import DEFAULT_RUN_DATE, Calendar
from branchtally.functions.dates import GRAINS, explode_periods
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, MASTER_ID
from branchtally.plans.mart import MONTH, assemble_mart
from branchtally.plans.queries import branch_monthly_performance
from branchtally.plans.warehouse import TableCatalog, Warehouse
from branchtally.serving import reports, semantics, views
from branchtally.serving.metric_files import (
    COLLECTION_METRICS_PATH,
    evaluate_from_files,
)
from branchtally.serving.metrics import (
    PERIOD_COLUMN,
    MetricRequest,
    evaluate_metrics,
    build_rollup_expr,
)
from branchtally.sources.scratch import stash

UNKNOWN = "unknown"

# Disbursements and repayments for customers matched across both source systems, by point-in-time branch city.
MATCHED_LENDING_BY_CITY = MetricRequest(
    metrics=(
        semantics.FACT_DISBURSED,
        semantics.FACT_REPAID,
        semantics.FACT_REPAYMENT_RATIO,
    ),
    by=("branch__city", "customer__match_method"),
    grain="quarter",
    where={"customer__match_method": ("national_id", "phone_and_name")},
)
COLLECTIONS_BY_APPLICATION_STATUS = MetricRequest(
    metrics=("lent_amount", "loan_count", "collected_amount", "collection_ratio"),
    by=("loan__application__application_status",),
    grain="quarter",
    unlinked=UNKNOWN,
)


def branch_monthly_kpi_base(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all ten mart metrics per branch and month."""
    return views.KPI_BASE.over(branch_monthly_performance(spark, data_dir, run_date))


def executive_monthly_trend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly totals and ratios across all branches, oldest month first."""
    return views.EXECUTIVE_TREND.over(
        branch_monthly_performance(spark, data_dir, run_date)
    ).orderBy(MONTH)


def branch_risk_watchlist(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return claims, disbursements and their ratio for each branch-month with a positive disbursement total."""
    return _build_risk_watchlist(
        Warehouse.over_folder(spark, data_dir, run_date).resolve_identities_once()
    )


def top_risk_branch_months(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limit: int = 30,
) -> DataFrame:
    """Return the branch-months with the highest claim-to-disbursement ratio."""
    return reports.get_top_risk_branch_months(
        branch_risk_watchlist(spark, data_dir, run_date), limit
    )


def branch_leaderboard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    month: date | None = None,
) -> DataFrame:
    """Rank branches by disbursement amount in ``month``, which defaults to the month before the run date."""
    month = month or run_date.replace(day=1) - timedelta(days=1)
    return reports.build_leaderboard(
        branch_monthly_kpi_base(spark, data_dir, run_date), month
    )


def latest_mart_rows(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limit: int = 20,
) -> DataFrame:
    """Preview the mart's latest months, where any future-dated payments appear."""
    return reports.get_latest_rows(
        branch_monthly_performance(spark, data_dir, run_date), limit
    )


def rolling_branch_kpis(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return trailing totals and growth per branch for every month from the calendar start through the run date."""
    first_month = Calendar.around(run_date).first_day.replace(day=1)
    mart_df = branch_monthly_performance(spark, data_dir, run_date)
    return reports.compute_rolling_kpis(mart_df, first_month, run_date.replace(day=1))


def risk_drill_down(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limit: int = 30,
) -> DataFrame:
    """Return the individual claims that contribute to the highest-risk branch-months."""
    warehouse = Warehouse.over_folder(
        spark, data_dir, run_date
    ).resolve_identities_once()
    top_risk_df = reports.get_top_risk_branch_months(
        _build_risk_watchlist(warehouse), limit
    )
    return reports.get_contributing_claims(
        top_risk_df, warehouse.claims, warehouse.policies, warehouse.customer_links
    )


def mart_metrics_by_city_quarter(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the ten mart metrics by current branch city and quarter."""
    warehouse = Warehouse.over_folder(
        spark, data_dir, run_date
    ).resolve_identities_once()
    request = MetricRequest(
        semantics.MART_METRICS, ["current_branch__city"], "quarter", unlinked=UNKNOWN
    )
    return evaluate_metrics(warehouse, request).select(
        col("current_branch__city").alias("city"),
        col(PERIOD_COLUMN).alias("quarter_start_date"),
        *(metric.name for metric in semantics.MART_METRICS),
    )


def fact_metrics_by_period(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the four fact totals at every grain, scanning the facts once and rolling up from daily totals."""
    warehouse = Warehouse.over_folder(
        spark, data_dir, run_date
    ).resolve_identities_once()
    metric_names = [metric.name for metric in semantics.FACT_TOTALS]
    return (
        evaluate_metrics(warehouse, MetricRequest(metric_names, grain="day"))
        .select(explode_periods(col(PERIOD_COLUMN), GRAINS), *metric_names)
        .groupBy("grain", PERIOD_COLUMN)
        .agg(
            *(
                build_rollup_expr(metric).alias(metric.name)
                for metric in semantics.FACT_TOTALS
            )
        )
    )


def repayments_by_entity(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate repayments by point-in-time city and match method, loan status and weekend flag."""
    request = MetricRequest(
        metrics=[
            semantics.FACT_REPAID,
            semantics.AggregateMetric("repayment_count", semantics.REPAYMENT),
        ],
        by=[
            "branch__city",
            "customer__match_method",
            "loan__loan_status",
            "calendar_day__is_weekend",
        ],
        unlinked=UNKNOWN,
    )
    return _strip_link_prefixes(
        declared_metric_request(spark, data_dir, run_date, request)
    )


def insurance_by_entity(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate premiums and claims by product type and customer match method."""
    request = MetricRequest(
        metrics=[semantics.FACT_PREMIUMS, semantics.FACT_CLAIMED],
        by=["policy__product_type", "customer__match_method"],
        unlinked=UNKNOWN,
    )
    return _strip_link_prefixes(
        declared_metric_request(spark, data_dir, run_date, request)
    )


def cross_fact_ratio(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the repayment-to-disbursement ratio per master customer and year."""
    metrics = [
        semantics.FACT_REPAID,
        semantics.FACT_DISBURSED,
        semantics.FACT_REPAYMENT_RATIO,
    ]
    request = MetricRequest(metrics, [f"customer__{MASTER_ID}"], "year")
    return _strip_link_prefixes(
        declared_metric_request(spark, data_dir, run_date, request)
    ).select(
        MASTER_ID,
        year(PERIOD_COLUMN).alias("year_number"),
        *(metric.name for metric in metrics),
    )


def dimension_row_metrics(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the calendar days, branch versions and customer versions that start in each month."""
    metric_names = [metric.name for metric in semantics.DIMENSION_ROW_METRICS]
    return (
        evaluate_metrics(
            Warehouse.over_folder(spark, data_dir, run_date),
            MetricRequest(metric_names, grain="month"),
        )
        .unpivot(PERIOD_COLUMN, metric_names, "metric", "row_count")
        .dropna(subset="row_count")
        .select("metric", col(PERIOD_COLUMN).alias(MONTH), "row_count")
    )


def declared_metric_request(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    request: MetricRequest = MATCHED_LENDING_BY_CITY,
) -> DataFrame:
    """Evaluate a request for declared metrics. Defaults to quarterly lending to matched customers by city."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    entities = request.totals_by_entity()
    if semantics.BRANCH_MONTH in entities:
        warehouse.resolve_identities_once()
    if any(semantics.CUSTOMER.name in entity.links for entity in entities):
        customers_df = warehouse.dim_customer.select(
            *semantics.CUSTOMER.attributes, CUSTOMER_ID, HOLDER_ID
        )
        warehouse.pin("dim_customer", stash(customers_df, "dim-customer"))
    return evaluate_metrics(warehouse, request)


def evaluate_metric_files(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    metric_files: Sequence[str | Path] = (COLLECTION_METRICS_PATH,),
    request: MetricRequest = COLLECTIONS_BY_APPLICATION_STATUS,
) -> DataFrame:
    """Evaluate a request for YAML metrics. Defaults to lending and collections by quarter and application status."""
    result_df = evaluate_from_files(
        TableCatalog(Warehouse.over_folder(spark, data_dir, run_date)),
        metric_files,
        request,
    )
    return _strip_link_prefixes(result_df).withColumnRenamed(
        PERIOD_COLUMN, f"{request.grain}_start_date"
    )


def _build_risk_watchlist(warehouse: Warehouse) -> DataFrame:
    """Build the watchlist from just two of the mart's five inputs, since it only covers months with disbursements."""
    return views.RISK_WATCHLIST.over(
        assemble_mart(warehouse.monthly_disbursements, warehouse.monthly_claims)
    )


def _strip_link_prefixes(df: DataFrame) -> DataFrame:
    return df.toDF(*(column.rpartition("__")[2] for column in df.columns))
