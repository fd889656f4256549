"""Backfill the mart as of past logical dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql.functions import col, lit

from branchtally.clock import LogicalDate, end_of_day, load_stamp
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.files import FileTableSource
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import TableStore

MART_HISTORY = "branch_monthly_performance_history"


def backfill_mart(
    landing: FileTableSource, store: TableStore, logical_dates: Iterable[LogicalDate]
) -> None:
    """Write each date's mart to ``MART_HISTORY``, built from the data loaded by the end of that day.

    Each date is committed in a separate transaction and overwrites only its own rows. After an interruption,
    rerunning with the same dates resumes from the first unfinished one.
    """
    run_dates = sorted(
        {load_stamp(logical_date).date() for logical_date in logical_dates}
    )
    if not run_dates:
        raise ValueError("a backfill needs at least one logical date")
    requested_dates = [run_date.isoformat() for run_date in run_dates]
    checkpoint = store.state().notes.get("unfinished_backfill") or {}
    completed_count = (
        checkpoint["done"] if checkpoint.get("dates") == requested_dates else 0
    )

    def get_warehouse_as_of(run_date: date) -> Warehouse:
        return Warehouse(
            landing, run_date, loads=col("loaded_at") <= lit(end_of_day(run_date))
        )

    with scratch_scope(store.spark):
        # Matches and versions never depend on later snapshots, so reuse the last date's customer history for all dates.
        customer_history_df = stash(
            get_warehouse_as_of(run_dates[-1]).customer_trail, "customer-trail"
        )
        for position, run_date in enumerate(
            run_dates[completed_count:], start=completed_count + 1
        ):
            with scratch_scope(store.spark), store.transaction() as txn:
                warehouse = get_warehouse_as_of(run_date)
                warehouse.pin(
                    "customer_trail", customer_history_df.where(warehouse.loads)
                )
                mart_df = (
                    warehouse.resolve_identities_once().branch_monthly_performance.drop(
                        "branch_month_sk"
                    )
                )
                date_lit = lit(run_date)
                txn.replace_where(
                    MART_HISTORY,
                    col("run_date") == date_lit,
                    mart_df.select(date_lit.alias("run_date"), "*"),
                )
                progress = {"dates": requested_dates, "done": position}
                txn.notes["unfinished_backfill"] = (
                    progress if position < len(run_dates) else None
                )
