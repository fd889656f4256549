"""Write jobs exposed as named queries: each runs against a temporary store and returns the result read back from it.

They act as dry runs over a directory of landing tables, which they never modify.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from branchtally.clock import DEFAULT_LOAD_DATE, DEFAULT_RUN_DATE, LogicalDate
from branchtally.functions.amounts import sum_or_zero
from branchtally.jobs import (
    backfill,
    build,
    current_state,
    incremental,
    layout,
    model_catalog,
    policy_extract,
)
from branchtally.jobs.loan_book import statements, store_loan_book
from branchtally.jobs.refresh import publish
from branchtally.operators.frames import max_timestamp, union_by_name
from branchtally.operators.history import VALID_FROM, VALID_TO
from branchtally.operators.merge import latest_per_key
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, MASTER_ID
from branchtally.plans.mart import MONTH
from branchtally.plans.queries import branch_monthly_performance
from branchtally.plans.warehouse import MART, Warehouse
from branchtally.quality.suites import run_mart_tests
from branchtally.serving.declarations import CLAIM_VIEWS_PATH, ViewConfig
from branchtally.serving.semantics import TOTAL_CLAIMED, TOTAL_DISBURSED
from branchtally.serving.views import reconcile_totals
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.schemas import (
    CUSTOMERS,
    HOLDERS,
    LOAN_CHANGES,
    LOANS,
    POLICIES,
    POLICY_EXTRACT,
)
from branchtally.sources.store import TableStore

DEFAULT_BACKFILL_DATES = tuple(
    DEFAULT_RUN_DATE - timedelta(days=days) for days in (60, 30)
)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all twenty models and return the row count of each."""
    landing = ParquetTableSource(spark, data_dir)
    store = TableStore.temporary(spark)
    return build.count_model_rows(
        build.build(landing, store, run_date, full_refresh, register=True)
    )


def catalog_warehouse_models(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build and register the models, then list their columns by resolving their SQL names in a new session."""
    build.build(
        ParquetTableSource(spark, data_dir),
        TableStore.temporary(spark),
        run_date,
        register=True,
    )
    return model_catalog.list_model_columns(spark.newSession())


def mart_test_suite(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the warehouse and test its dimensions, facts and mart."""
    return run_mart_tests(
        build.build(
            ParquetTableSource(spark, data_dir), TableStore.temporary(spark), run_date
        )
    )


def publish_serving_views(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Store the mart, publish the serving views for this session, and return control totals for each view."""
    return union_by_name(
        view_df.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            sum_or_zero(TOTAL_DISBURSED.name).alias("disbursement_total"),
            sum_or_zero(TOTAL_CLAIMED.name).alias("claim_total"),
        )
        for name, view_df in publish(
            _build_and_store_mart(spark, data_dir, run_date)
        ).items()
    )


def publish_declared_views(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    config_path: str | Path = CLAIM_VIEWS_PATH,
) -> DataFrame:
    """Store the model named in a view config file, publish its views, and return the first view."""
    config = ViewConfig.read(config_path)
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    store = TableStore.temporary(spark)
    with store.transaction() as txn:
        txn.replace(config.table, warehouse.read(f"{config.schema}.{config.table}"))
    model_catalog.register_models(warehouse.landing, store.state(), [config.table])
    return config.publish(spark)[config.views[0].name]


def reconcile_serving_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the serving views, then check that they exist and that their totals match the stored mart."""
    store = _build_and_store_mart(spark, data_dir, run_date)
    publish(store)
    return reconcile_totals(store.read(MART))


def write_clustered_facts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the four fact tables clustered for lookups, and return the monthly totals of each."""
    store = TableStore.temporary(spark)
    layout.store_facts(
        Warehouse.over_folder(spark, data_dir, run_date).resolve_identities_once(),
        store,
    )
    return layout.summarize_partitions(store)


def loan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loans and repayments bucketed by loan, and return every statement with its running balance."""
    store_loan_book(ParquetTableSource(spark, data_dir), TableStore.temporary(spark))
    return statements(spark)


def backfill_mart(
    spark: SparkSession,
    data_dir: str,
    logical_dates: Sequence[LogicalDate] = DEFAULT_BACKFILL_DATES,
) -> DataFrame:
    """Backfill and return the mart as of each logical date."""
    store = TableStore.temporary(spark)
    backfill.backfill_mart(ParquetTableSource(spark, data_dir), store, logical_dates)
    return store.read(backfill.MART_HISTORY)


def stage_loans_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed loans, then merge each loan's latest CDC upsert if it is past the high-water mark."""
    landing = ParquetTableSource(spark, data_dir)
    store = TableStore.temporary(spark)
    incremental.stage_loans(landing.read(LOANS.name), store)
    upserts_df = landing.read(LOAN_CHANGES.name).where(~col("is_deleted"))
    incremental.stage_loans(latest_per_key(upserts_df, LOANS.key, ["change_id"]), store)
    return store.read(build.STAGED_LOANS)


def dim_customer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the customer dimension, and return each version with its merge action."""
    landing = ParquetTableSource(spark, data_dir)
    store = TableStore.temporary(spark)
    last_load_ts = max_timestamp(
        union_by_name(
            landing.read(spec.name).select("loaded_at") for spec in (CUSTOMERS, HOLDERS)
        )
    )
    incremental.extend_customer_dimension(landing, store, before=last_load_ts)
    incremental.extend_customer_dimension(landing, store)
    is_opened, is_closed = (
        col(col_name) == lit(last_load_ts) for col_name in (VALID_FROM, VALID_TO)
    )
    return incremental.read_customer_dimension(store.state()).select(
        "customer_key",
        MASTER_ID,
        CUSTOMER_ID,
        HOLDER_ID,
        "match_method",
        "primary_branch_id",
        VALID_FROM,
        VALID_TO,
        "is_current",
        "version_number",
        when(is_opened, "opened")
        .when(is_closed, "closed")
        .otherwise("untouched")
        .alias("merge_action"),
    )


def restate_monthly_repayments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the changes to monthly totals from loads in the run date's month, flagging restated closed months."""
    landing = ParquetTableSource(spark, data_dir)
    store = TableStore.temporary(spark)
    open_month = run_date.replace(day=1)
    incremental.update_repayment_totals(
        landing, store, before=datetime.combine(open_month, time(), UTC)
    )
    deltas_df = incremental.update_repayment_totals(landing, store)
    return deltas_df.withColumn("is_restated", col(MONTH) < lit(open_month))


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer batches and return the latest record for each customer."""
    store = TableStore.temporary(spark)
    current_state.upsert_customers(
        ParquetTableSource(spark, data_dir).read(CUSTOMERS.name), store
    )
    return store.read(CUSTOMERS.name)


def apply_loan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC upserts and deletes, and return the resulting loans."""
    landing = ParquetTableSource(spark, data_dir)
    return current_state.apply_loan_changes(
        landing.read(LOAN_CHANGES.name), landing, TableStore.temporary(spark)
    )


def conform_policy_extract(
    spark: SparkSession, data_dir: str, logical_date: LogicalDate = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return every policy extract line cast to the declared types, with the fields that failed validation."""
    lines_df = ParquetTableSource(spark, data_dir).read(POLICY_EXTRACT.name)
    return policy_extract.conform_extract(
        lines_df, TableStore.temporary(spark), logical_date
    )


def _build_and_store_mart(
    spark: SparkSession, data_dir: str, run_date: date
) -> TableStore:
    store = TableStore.temporary(spark)
    with store.transaction() as txn:
        txn.replace(MART, branch_monthly_performance(spark, data_dir, run_date))
    return store
