"""Build the warehouse from the landing tables and reopen an existing build."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from branchtally.jobs.fact_months import (
    TimeColumn,
    compute_rows_for_months,
    find_stale_months,
)
from branchtally.jobs.layout import store_fact
from branchtally.jobs.loads import find_changed_loads, update_load_checksums
from branchtally.jobs.model_catalog import register_models
from branchtally.operators.frames import row_counts, union_by_name
from branchtally.operators.history import VALID_FROM, VALID_TO
from branchtally.operators.merge import merge_newer
from branchtally.plans import identity, mart, rollups
from branchtally.plans.dimensions import CUSTOMER_HISTORY
from branchtally.plans.staging import model_name
from branchtally.plans.warehouse import FACTS, LAYER_BY_MODEL, LAYERS, MART, Warehouse
from branchtally.session import map_concurrently
from branchtally.sources.catalog import create_view, quoted
from branchtally.sources.files import FileTableSource
from branchtally.sources.schemas import CUSTOMERS, HOLDERS, LOANS
from branchtally.sources.scratch import scratch_scope
from branchtally.sources.store import StoreSnapshot, TableStore, Transaction

STAGED_LOANS = model_name(LOANS)
CASHFLOW = "daily_loan_cashflow"
CASHFLOW_DAY = TimeColumn("cashflow_date", is_day=True)
RECORDS_PER_TASK = 500_000

# Models materialized as tables. Each wave depends only on earlier waves, so its models are written concurrently.
# The remaining models only rename or select columns of a stored table, so they stay views to avoid duplicating data.
BUILD_WAVES = (
    ("customer_360", STAGED_LOANS, "policy_claim_summary", "dim_branch", "dim_date"),
    ("dim_customer", CASHFLOW),
    ("fact_disbursement", "fact_policy", "fact_claim"),
    ("fact_repayment", MART),
)


def build(
    landing: FileTableSource,
    store: TableStore,
    run_date: date,
    full_refresh: bool = False,
    serve: bool = True,
    register: bool = False,
    keep_unchanged: bool = False,
) -> Warehouse:
    """Build all models and commit them atomically.

    Unless ``full_refresh`` is set, staged loans are merged incrementally from the table's high-water mark, and only new
    or replaced snapshots go through identity resolution and into the customer history. All other tables are overwritten.
    Published views are repointed to the new mart. If ``serve`` is false, they stay on the previous mart until they are
    republished. With ``register``, the models are registered in the catalog under names such as ``marts.dim_customer``
    after this build and every subsequent one.

    With ``keep_unchanged``, the facts and the daily cashflow are recomputed and written only for months affected by new
    loads. Other months keep their existing files, including the timestamp of the build that wrote them.
    """
    warehouse = Warehouse(landing, run_date)
    warehouse.cashflow_plan = rollups.cashflow_in_day_ranges
    built_at = datetime.now(UTC)
    before = store.state()
    baseline = before if keep_unchanged and not full_refresh else None

    def with_loaded_at(df: DataFrame) -> DataFrame:
        return df.withColumn("loaded_at", lit(built_at))

    def plan_model(model: str) -> DataFrame:
        df = warehouse.read(model)
        return (
            with_loaded_at(df)
            if LAYER_BY_MODEL[model] == "marts" and model != "dim_date"
            else df
        )

    def materialize_model(txn: Transaction, model: str) -> None:
        if model == STAGED_LOANS:
            merge_newer(
                txn, model, plan_model(model), LOANS.key, "loaded_at", full_refresh
            )
        elif model == "customer_360":
            _resolve_changed_snapshot_identities(txn, warehouse, full_refresh)
        elif (
            model == "dim_customer"
            and "resolved_loads" in before.notes
            and not full_refresh
        ):
            txn.replace(
                model,
                with_loaded_at(_build_incremental_customer_dimension(before, txn)),
            )
        elif model in FACTS:
            months = find_stale_months(txn, model, warehouse, baseline)
            store_fact(
                txn,
                model,
                with_loaded_at(compute_rows_for_months(warehouse, model, months)),
                months,
            )
        elif model == CASHFLOW:
            _write_cashflow(
                txn, warehouse, find_stale_months(txn, model, warehouse, baseline)
            )
        else:
            txn.replace(model, plan_model(model))
        warehouse.pin(model, txn.read(model))
        if model == "dim_customer":
            warehouse.suit_joins_to_history()
        elif model == CASHFLOW:
            warehouse.pin(
                "monthly_repayments",
                mart.monthly_cashflow(warehouse.daily_loan_cashflow),
            )

    with scratch_scope(store.spark), store.transaction() as txn:
        for wave in BUILD_WAVES:
            map_concurrently(
                store.spark, lambda model: materialize_model(txn, model), wave
            )
        txn.notes["run_date"] = run_date.isoformat()
        txn.notes["registered"] = register or txn.notes.get("registered", False)
    if txn.notes["registered"]:
        register_models(landing, store.state())
    if serve:
        refresh_mart_catalog(store)
    return warehouse


def _resolve_changed_snapshot_identities(
    txn: Transaction, warehouse: Warehouse, full_refresh: bool
) -> None:
    """Resolve identities for changed snapshots. Matching is per snapshot, so results for unchanged ones stay valid."""
    landing = warehouse.landing
    specs = (CUSTOMERS, HOLDERS)
    previous_paths = {} if full_refresh else txn.notes.get("resolved_paths", {})
    checksums = update_load_checksums(
        landing, specs, txn.notes.get("resolved_loads", {}), previous_paths
    )
    if full_refresh or "resolved_loads" not in txn.notes:
        total_rows = sum(row_count for row_count, _ in checksums.values())
        num_partitions = max(
            total_rows // RECORDS_PER_TASK,
            warehouse.spark.sparkContext.defaultParallelism,
        )
        txn.replace(
            "customer_360",
            identity.customer_360(
                warehouse.customers, warehouse.holders, num_partitions
            ),
        )
    elif changed_loads := find_changed_loads(txn.notes["resolved_loads"], checksums):
        is_changed = col("loaded_at").isin(changed_loads)
        resolved_df = identity.customer_360(
            warehouse.customers.where(is_changed), warehouse.holders.where(is_changed)
        )
        txn.replace_where("customer_360", is_changed, resolved_df)
    txn.notes["resolved_loads"] = checksums
    is_store = isinstance(landing, StoreSnapshot)
    txn.notes["resolved_paths"] = {
        spec.name: landing.paths(spec.name) for spec in specs if is_store
    }


def _write_cashflow(
    txn: Transaction, warehouse: Warehouse, months: list[date] | None
) -> None:
    """Write the daily cashflow sorted by day, so that overwriting a month touches few files."""
    df = compute_rows_for_months(warehouse, CASHFLOW, months).sort(
        CASHFLOW_DAY.name, "loan_id"
    )
    if months is None:
        txn.replace(CASHFLOW, df)
    elif months:
        txn.replace_where(CASHFLOW, CASHFLOW_DAY.in_months(months), df)


def _build_incremental_customer_dimension(
    before: StoreSnapshot, current: StoreSnapshot
) -> DataFrame:
    """Rebuild the customer dimension from the first changed snapshot onward, reusing earlier stored versions."""
    existing_df = before.read("dim_customer").drop("loaded_at")
    changed_loads = find_changed_loads(
        before.notes["resolved_loads"], current.notes["resolved_loads"]
    )
    if not changed_loads:
        return existing_df
    retained_df = existing_df.where(col(VALID_FROM) < lit(changed_loads[0])).drop(
        VALID_TO, "is_current", "version_number"
    )
    snapshots = current.read("customer_360").where(
        col("loaded_at") >= lit(changed_loads[0])
    )
    return CUSTOMER_HISTORY.with_ends(
        retained_df.unionByName(CUSTOMER_HISTORY.later_starts(retained_df, snapshots))
    )


def open_warehouse(landing: FileTableSource, store: TableStore) -> Warehouse:
    """Open the latest build: its materialized tables, plus the views over those and the landing tables."""
    snapshot = store.state()
    if "run_date" not in snapshot.notes:
        raise ValueError(f"nothing has been built in {store.folder.location}")
    warehouse = Warehouse(landing, date.fromisoformat(snapshot.notes["run_date"]))
    for model in LAYER_BY_MODEL:
        if model in snapshot:
            warehouse.pin(model, snapshot.read(model))
    return warehouse


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the layer, name and row count of each model."""
    return union_by_name(
        row_counts({model: warehouse.read(model) for model in models}, "model").select(
            lit(layer).alias("layer"), "*"
        )
        for layer, models in LAYERS.items()
    )


def register_mart(store: TableStore, database: str | None = None) -> None:
    """Register the stored mart as a catalog view that subsequent builds refresh."""
    with store.transaction() as txn:
        txn.notes["exposed_in"] = sorted(
            {*txn.notes.get("exposed_in", ()), database or ""}
        )
    refresh_mart_catalog(store)


def refresh_mart_catalog(store: TableStore) -> None:
    """Point the mart's catalog views at the latest commit."""
    snapshot = store.state()
    for database in snapshot.notes.get("exposed_in", ()):
        (location,) = snapshot.paths(MART)
        create_view(
            store.spark, MART, f"SELECT * FROM parquet.{quoted(location)}", database
        )
