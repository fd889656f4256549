"""Maintain current-state tables through upserts, appends or change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from branchtally.clock import LogicalDate, load_stamp
from branchtally.jobs.ingest import stamped
from branchtally.operators.conform import conform_to_schema
from branchtally.operators.merge import (
    AppendResult,
    LayeredTable,
    append_unique,
    latest_per_key,
    upsert,
)
from branchtally.sources.files import FileTableSource
from branchtally.sources.schemas import (
    CUSTOMERS,
    BOOLEAN_TYPE,
    ID_TYPE,
    LOANS,
    REPAYMENTS,
)
from branchtally.sources.store import StoreSnapshot, TableStore, Transaction


def upsert_customers(batches: DataFrame, store: TableStore) -> None:
    """Upsert customer batches, one per ``loaded_at``, oldest first. Customers missing from the batches are retained.

    Each batch overwrites all columns, so only the latest record per customer matters and a backlog of any size is
    applied in a single merge.
    """
    keys = [CUSTOMERS.id_column]
    with store.transaction() as txn:
        upsert(
            txn,
            CUSTOMERS.name,
            latest_per_key(conform_to_schema(batches, CUSTOMERS), keys, ["loaded_at"]),
            keys,
        )


def append_repayments(
    repayments: DataFrame, store: TableStore, logical_date: LogicalDate = None
) -> AppendResult:
    """Append repayments atomically with a load timestamp. Reject the entire batch if it would duplicate an id."""
    df = stamped(repayments, REPAYMENTS, load_stamp(logical_date))
    with store.transaction() as txn:
        return append_unique(txn, REPAYMENTS.name, df, REPAYMENTS.id_column)


class LoanReplica:
    """A CDC replica of the loan table that keeps the latest row per loan, as ranked by ``order``.

    Deletes are stored as tombstones so that an older, late-arriving change cannot restore a deleted loan.
    """

    def __init__(
        self,
        table: str,
        order: tuple[str, ...],
        kind: type[LayeredTable] = LayeredTable,
    ):
        self.table = table
        self.loans = kind(table, (LOANS.id_column,), order)
        self._schema = LOANS.schema.add("change_id", ID_TYPE).add(
            "is_deleted", BOOLEAN_TYPE
        )

    def start_from(self, txn: Transaction, landing: FileTableSource) -> None:
        """Bootstrap the replica from the landed loans if it does not exist yet."""
        if self.table not in txn:
            txn.adopt(self.table, landing.paths(LOANS.name), self._schema)

    def apply(self, txn: Transaction, change_log: DataFrame) -> None:
        self.loans.add(
            txn,
            latest_per_key(
                change_log.select(*self._schema.names), LOANS.key, self.loans.order
            ),
        )

    def fold(self, txn: Transaction) -> None:
        self.loans.fold(txn)

    def with_deleted(self, snapshot: StoreSnapshot) -> DataFrame:
        """Return all loans, including deleted ones. ``change_id`` is null for loans with no change events."""
        return self.loans.read(snapshot).fillna({"is_deleted": False})

    def live(self, snapshot: StoreSnapshot) -> DataFrame:
        return self.with_deleted(snapshot).where(~col("is_deleted")).drop("is_deleted")


LOANS_BY_LOG_POSITION = LoanReplica("loans_by_log_position", order=("change_id",))


def apply_loan_changes(
    change_log: DataFrame, landing: FileTableSource, store: TableStore
) -> DataFrame:
    """Merge any subset of the change log, in any order, into the replica and return the non-deleted loans."""
    with store.transaction() as txn:
        LOANS_BY_LOG_POSITION.start_from(txn, landing)
        LOANS_BY_LOG_POSITION.apply(txn, change_log)
        LOANS_BY_LOG_POSITION.fold(txn)
    loans = LOANS_BY_LOG_POSITION.live(store.state())
    return loans.drop("loaded_at").withColumnRenamed("change_id", "last_change_id")
