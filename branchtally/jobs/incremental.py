"""Update stored models incrementally, reading only the data loaded since their last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from branchtally.functions.amounts import TOTAL_TYPE, sum_or_zero
from branchtally.functions.dates import utc_month
from branchtally.jobs.build import STAGED_LOANS
from branchtally.jobs.loads import find_changed_loads, compute_load_checksums
from branchtally.operators.frames import max_timestamp, union_by_name
from branchtally.operators.history import VALID_FROM
from branchtally.operators.joins import lookup_join
from branchtally.operators.merge import (
    LayeredTable,
    batch_range_filter,
    merge_newer,
    upsert,
)
from branchtally.plans import identity, mart, staging
from branchtally.plans.dimensions import CUSTOMER_HISTORY
from branchtally.plans.rollups import is_completed
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import CUSTOMERS, HOLDERS, LOANS, REPAYMENTS, TableSpec
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import StoreSnapshot, TableStore

CUSTOMER_VERSION_STARTS = "dim_customer_incremental"
CONTRIBUTIONS = LayeredTable("repayment_contributions", keys=("repayment_id",))
MONTHLY_REPAYMENTS = "monthly_repayments"
REPAYMENT_MOVEMENTS = "monthly_repayment_movements"


def stage_loans(
    loans: DataFrame, store: TableStore, full_refresh: bool = False
) -> None:
    """Merge landed loans (one row per id) into the staging table if they are newer than its high-water mark."""
    with store.transaction() as txn:
        merge_newer(
            txn,
            STAGED_LOANS,
            staging.stage_table(loans, LOANS),
            LOANS.key,
            "loaded_at",
            full_refresh,
        )


def extend_customer_dimension(
    landing: TableSource, store: TableStore, before: datetime | None = None
) -> None:
    """Apply unprocessed snapshots to the customer dimension, optionally only those loaded earlier than ``before``.

    Only version starts are stored, so a new snapshot appends its changes without rewriting existing rows. The latest
    snapshot of the previous run is rechecked: if it has since been completed or corrected, its version starts are
    replaced. Older snapshots are not read. Afterwards, ``read_customer_dimension`` matches a full rebuild.
    """
    metadata_key = f"{CUSTOMER_VERSION_STARTS}_newest_load"
    with store.transaction() as txn:
        old_checksums = txn.notes.get(metadata_key, {})
        is_recent = _loaded_between(
            min(map(datetime.fromisoformat, old_checksums), default=None), before
        )
        new_checksums = compute_load_checksums(
            landing.read(spec.name).where(is_recent) for spec in (CUSTOMERS, HOLDERS)
        )
        first_changed_load = min(
            find_changed_loads(old_checksums, new_checksums), default=None
        )
        load_filter = _loaded_between(first_changed_load, before)
        snapshots = identity.customer_360(
            *(_stage_loads(landing, spec, load_filter) for spec in (CUSTOMERS, HOLDERS))
        )
        if CUSTOMER_VERSION_STARTS not in txn:
            txn.replace(CUSTOMER_VERSION_STARTS, CUSTOMER_HISTORY.starts(snapshots))
        elif first_changed_load and new_checksums:
            is_stale = col(VALID_FROM) >= lit(first_changed_load)
            version_starts = CUSTOMER_HISTORY.later_starts(
                txn.read(CUSTOMER_VERSION_STARTS).where(~is_stale), snapshots
            )
            txn.replace_where(CUSTOMER_VERSION_STARTS, is_stale, version_starts)
        if latest_load := max(new_checksums, key=datetime.fromisoformat, default=None):
            txn.notes[metadata_key] = {latest_load: new_checksums[latest_load]}


def read_customer_dimension(snapshot: StoreSnapshot) -> DataFrame:
    """Read the dimension maintained by ``extend_customer_dimension``, including its derived columns."""
    return CUSTOMER_HISTORY.with_ends(snapshot.read(CUSTOMER_VERSION_STARTS))


def update_repayment_totals(
    landing: TableSource, store: TableStore, before: datetime | None = None
) -> DataFrame:
    """Update the monthly totals with loads since the last run, optionally only those earlier than ``before``.

    Each repayment's contribution is stored by id, so a redelivered repayment, changed or not, adjusts the totals only by
    the delta. The same applies to a corrected load that reuses the latest load timestamp. If landing has been fully
    reloaded, repayments that are no longer present are retracted. A repayment is attributed to the branch its loan had
    when the repayment was last loaded.

    Returns the deltas per branch and month: the net ``added_rows`` and ``added_amount``, the ``previous_amount`` and
    the new ``repayment_amount``.
    """
    metadata_key = f"{MONTHLY_REPAYMENTS}_loaded_through"
    with scratch_scope(store.spark), store.transaction() as txn:
        watermark = (
            datetime.fromisoformat(txn.notes[metadata_key])
            if metadata_key in txn
            else None
        )
        if watermark and before and before <= watermark:
            raise ValueError(
                f"the totals already hold the loads up to {watermark.isoformat()}"
            )
        repayments = _stage_loads(
            landing, REPAYMENTS, _loaded_between(watermark, before)
        )
        incoming_df = stash(
            _compute_contributions(repayments, landing.read(LOANS.name)),
            "contributions",
        )
        if (
            not watermark
            or landing.read(REPAYMENTS.name)
            .where(_loaded_between(None, watermark))
            .isEmpty()
        ):
            replaced_df = (
                CONTRIBUTIONS.read(txn)
                if CONTRIBUTIONS.name in txn
                else incoming_df.limit(0)
            )
            CONTRIBUTIONS.replace(txn, incoming_df)
        else:
            in_range = batch_range_filter(incoming_df, "repayment_id")
            replaced_df = CONTRIBUTIONS.read(
                txn,
                lambda df: df.where(in_range).join(incoming_df, "repayment_id", "semi"),
            )
            CONTRIBUTIONS.add(txn, incoming_df)
        movements = txn.replace(
            REPAYMENT_MOVEMENTS, _movements(txn, incoming_df, replaced_df)
        )
        totals = movements.select(*mart.GRAIN, "repayment_amount", "repayment_count")
        upsert(txn, MONTHLY_REPAYMENTS, totals, mart.GRAIN)
        if latest_load := max_timestamp(repayments):
            txn.notes[metadata_key] = latest_load.isoformat()
    return movements.drop("repayment_count")


def read_repayment_totals(snapshot: StoreSnapshot) -> DataFrame:
    """Read the totals maintained by ``update_repayment_totals`` for each branch and month with repayments."""
    return (
        snapshot.read(MONTHLY_REPAYMENTS)
        .where("repayment_count > 0")
        .drop("repayment_count")
    )


def _compute_contributions(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each repayment's contribution to its branch and month. The branch is null if the loan is unknown."""
    return lookup_join(
        repayments, loans.select("loan_id", "branch_id"), "loan_id", "left"
    ).select(
        "repayment_id",
        "branch_id",
        utc_month("paid_at").alias(mart.MONTH),
        when(is_completed(), col("amount")).alias("amount"),
    )


def _movements(
    snapshot: StoreSnapshot, incoming_df: DataFrame, replaced_df: DataFrame
) -> DataFrame:
    deltas = (
        union_by_name(
            [
                incoming_df.withColumn("sign", lit(1)),
                replaced_df.withColumn("sign", lit(-1)),
            ]
        )
        .groupBy(*incoming_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0 AND branch_id IS NOT NULL")
        .groupBy(*mart.GRAIN)
        .agg(
            F.sum("sign").alias("added_rows"),
            sum_or_zero(col("sign") * col("amount")).alias("added_amount"),
        )
    )
    schema_template = deltas.selectExpr(
        *mart.GRAIN, "added_amount AS repayment_amount", "added_rows AS repayment_count"
    )
    existing_totals = (
        snapshot.read(MONTHLY_REPAYMENTS)
        if MONTHLY_REPAYMENTS in snapshot
        else schema_template.limit(0)
    )
    return deltas.join(existing_totals, list(mart.GRAIN), "left").select(
        *deltas.columns,
        col("repayment_amount").alias("previous_amount"),
        (zeroifnull("repayment_amount") + col("added_amount"))
        .cast(TOTAL_TYPE)
        .alias("repayment_amount"),
        (zeroifnull("repayment_count") + col("added_rows")).alias("repayment_count"),
    )


def _stage_loads(
    landing: TableSource, spec: TableSpec, load_filter: Column
) -> DataFrame:
    return staging.stage_table(landing.read(spec.name).where(load_filter), spec)


def _loaded_between(start: datetime | None, before: datetime | None) -> Column:
    start_filter = lit(True) if start is None else col("loaded_at") >= lit(start)
    return (
        start_filter
        if before is None
        else start_filter & (col("loaded_at") < lit(before))
    )
