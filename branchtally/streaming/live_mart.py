"""Incrementally maintain the branch-month mart from the loan, repayment and claim feeds.

Each feed is merged into a copy of its landing table. After a load, each table reports its inserted and deleted rows,
and only those deltas are propagated through the joins into the stored totals. The deltas come from the tables rather
than the events, so the result is independent of the order in which the feeds arrive. This relies on two ledgers:
repayment totals per loan and month, which are reassigned when a loan changes branch, and a reference count of the
loans that qualify each customer as a cross-sell, which shows when a distinct count changes. Identity resolution runs
once, during the initial load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from branchtally.jobs.current_state import LOANS_BY_LOG_POSITION, LoanReplica
from branchtally.operators.deltas import (
    Ledger,
    TrackedTable,
    inserted,
    consolidate_delta,
)
from branchtally.operators.joins import KeySet
from branchtally.operators.merge import latest_per_key
from branchtally.plans import mart, mart_deltas, staging
from branchtally.plans.identity import CUSTOMER_ID, MASTER_ID
from branchtally.plans.warehouse import MART, Warehouse
from branchtally.session import map_concurrently
from branchtally.sources.files import FileTableSource
from branchtally.sources.schemas import CLAIMS, ID_TYPE, LOANS, REPAYMENTS, TableSpec
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import StoreSnapshot, TableStore, Transaction
from branchtally.streaming.claims import MESSAGE_ID_COLUMN, LandClaims
from branchtally.streaming.loans import CHANGE_ID_COLUMN, MergeLoans
from branchtally.streaming.progress import ProgressLog
from branchtally.streaming.repayments import EVENT_ID_COLUMN, LandRepayments


class CurrentLoans(MergeLoans):
    """Maintains each loan's latest state. The result excludes deleted loans and those missing values the mart needs."""

    MIRROR = LoanReplica(
        LOANS_BY_LOG_POSITION.table, order=(CHANGE_ID_COLUMN,), kind=TrackedTable
    )
    CURRENT = MIRROR.loans

    name = "current_loans"
    tables = {MIRROR.table: ("loan_id",)}

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return _filter_valid_loans(self.CURRENT.read(snapshot))


class CurrentRepayments(LandRepayments):
    """Maintains a copy of the landing repayments table, upserting the latest valid event for each repayment."""

    CURRENT = TrackedTable(
        "repayments_by_event", keys=(REPAYMENTS.id_column,), order=(EVENT_ID_COLUMN,)
    )
    SCHEMA = REPAYMENTS.operational().schema.add(EVENT_ID_COLUMN, ID_TYPE)

    name = "current_repayments"

    def prepare(self, txn: Transaction) -> None:
        if self.CURRENT.name not in txn:
            txn.adopt(
                self.CURRENT.name,
                self.warehouse.landing.paths(REPAYMENTS.name),
                self.SCHEMA,
            )

    def land(self, txn: Transaction, events_df: DataFrame) -> None:
        super().land(txn, events_df)
        self.CURRENT.add(
            txn,
            latest_per_key(
                events_df.select(*self.SCHEMA.names), REPAYMENTS.key, [EVENT_ID_COLUMN]
            ),
        )

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return self.CURRENT.read(snapshot)


class CurrentClaims(LandClaims):
    """Maintains a copy of the landing claims table, upserting the latest valid message for each claim."""

    CURRENT = TrackedTable(
        LandClaims.CURRENT.name, keys=(CLAIMS.id_column,), order=(MESSAGE_ID_COLUMN,)
    )


JOBS_BY_TABLE = {
    LOANS: CurrentLoans,
    REPAYMENTS: CurrentRepayments,
    CLAIMS: CurrentClaims,
}
STATIC_MODELS = ("dim_branch", "customer_versions", "customer_links")

TOTALS = "mart_totals"
INSURED_BORROWERS = "insured_borrowers"
POLICY_BRANCHES = "policy_branches"
REPAYMENT_LEDGER = Ledger(
    "loan_month_repayments", keys=("loan_id", mart.MONTH), count="payments"
)
CROSS_SELL_LEDGER = Ledger(
    "cross_sell_references",
    keys=(mart_deltas.MASTER_HASH, MASTER_ID, *mart.GRAIN),
    count="loans",
)


class LiveMart:
    """Maintains the mart in a dedicated store. Branches, customers and policies are static data from ``landing``."""

    def __init__(self, landing: FileTableSource, store: TableStore, run_date: date):
        self._store = store
        self._static = Warehouse(landing, run_date)
        self._jobs = [job_cls(self._static) for job_cls in JOBS_BY_TABLE.values()]

    def catch_up(self, read_stream: Callable[[str], DataFrame]) -> DataFrame:
        """Run one load: process all available data from each feed, then update the mart in one commit and return it.

        The first call starts by building the mart from landing data only. An interrupted call is completed by the next.
        A new run date shifts the calendar, so it triggers a full rebuild of the totals.
        """
        with scratch_scope(self._store.spark), self._store.transaction() as txn:
            if MART not in txn:
                self._start(txn)
        for job in self._jobs:
            ProgressLog(self._store).follow(
                {job.name: job.start(read_stream(job.feed.name), self._store)}
            )
        with scratch_scope(self._store.spark), self._store.transaction() as txn:
            table_deltas = map_concurrently(
                txn.spark, lambda spec: _get_staged_delta(txn, spec), JOBS_BY_TABLE
            )
            if txn.notes.get("mart_run_date") != self._static.run_date.isoformat():
                self._rebuild(txn)
            elif metric_deltas := list(self._movements(txn, *table_deltas)):
                _publish_mart(txn, txn.read(TOTALS), *metric_deltas)
        return self._store.read(MART)

    def _start(self, txn: Transaction) -> None:
        resolved_warehouse = Warehouse(
            self._static.landing, self._static.run_date
        ).resolve_identities_once()
        map_concurrently(
            txn.spark,
            lambda model: txn.replace(model, getattr(resolved_warehouse, model)),
            STATIC_MODELS,
        )
        for job in self._jobs:
            job.prepare(txn)
        self._rebuild(txn)

    def _rebuild(self, txn: Transaction) -> None:
        """Rebuild the mart in full, treating each table as a single delta that inserts all of its rows."""
        loans_delta, repayments_delta, claims_delta = (
            inserted(_rename_to_staging_columns(job_cls.CURRENT.read(txn), spec))
            for spec, job_cls in JOBS_BY_TABLE.items()
        )
        branches_df, customer_versions_df, links_df = map(txn.read, STATIC_MODELS)
        policies_df = self._static.policies
        calendar = self._static.calendar

        def build_repayment_deltas() -> DataFrame:
            return mart_deltas.repayment_deltas(
                REPAYMENT_LEDGER.open(
                    txn, mart_deltas.loan_month_deltas(repayments_delta)
                ),
                loans_delta,
            )

        def build_claim_deltas() -> DataFrame:
            policy_branches_df = txn.replace(
                POLICY_BRANCHES, mart_deltas.policy_branches(policies_df, links_df)
            )
            return mart_deltas.claim_deltas(claims_delta, policy_branches_df)

        def build_cross_sell_deltas() -> DataFrame:
            insured_df = txn.replace(
                INSURED_BORROWERS,
                mart_deltas.insured_borrowers(policies_df, links_df, calendar),
            )
            reference_counts_df = CROSS_SELL_LEDGER.open(
                txn, mart_deltas.cross_sell_references(loans_delta, insured_df)
            )
            return mart_deltas.cross_sell_deltas(inserted(reference_counts_df))

        active_policies_df = mart.monthly_active_policies(
            policies_df, links_df, calendar
        )
        _publish_mart(
            txn,
            active_policies_df.withColumn(
                mart_deltas.SUPPORT_COUNT, col("active_policy_count")
            ),
            mart_deltas.disbursement_deltas(
                loans_delta, branches_df, customer_versions_df, calendar
            ),
            *map_concurrently(
                txn.spark,
                lambda build: build(),
                (build_repayment_deltas, build_claim_deltas, build_cross_sell_deltas),
            ),
        )
        txn.notes["mart_run_date"] = self._static.run_date.isoformat()

    def _movements(
        self,
        txn: Transaction,
        loans_delta: DataFrame | None,
        repayments_delta: DataFrame | None,
        claims_delta: DataFrame | None,
    ) -> Iterator[DataFrame]:
        """Update the ledgers and yield the resulting mart deltas. Stored rows are filtered by key before any shuffle."""
        if loans_delta is not None:
            loans_delta = stash(
                consolidate_delta(
                    loans_delta,
                    "loan_id",
                    CUSTOMER_ID,
                    "branch_id",
                    "principal_amount",
                    "disbursement_date",
                )
            )
            borrower_keys = KeySet(loans_delta, CUSTOMER_ID)
            branches_df = txn.read("dim_branch")
            customer_versions_df = borrower_keys.pick(txn.read("customer_versions"))
            yield mart_deltas.disbursement_deltas(
                loans_delta, branches_df, customer_versions_df, self._static.calendar
            )

            references_df = mart_deltas.cross_sell_references(
                loans_delta, borrower_keys.pick(txn.read(INSURED_BORROWERS))
            )
            yield mart_deltas.cross_sell_deltas(
                CROSS_SELL_LEDGER.post_references(txn, references_df)
            )

            # Join changed loans to the pre-load repayments, and changed repayments to the post-load loans.
            # This counts every pair exactly once, even when both sides changed.
            prior_repayments_df = KeySet(loans_delta, "loan_id").pick(
                txn.read(REPAYMENT_LEDGER.name)
            )
            yield mart_deltas.repayment_deltas(
                prior_repayments_df,
                consolidate_delta(loans_delta, "loan_id", "branch_id"),
            )
        if repayments_delta is not None:
            ledger_delta = REPAYMENT_LEDGER.post(
                txn, mart_deltas.loan_month_deltas(repayments_delta)
            )
            affected_loans_df = CurrentLoans.CURRENT.read(
                txn, KeySet(ledger_delta, "loan_id").pick
            )
            yield mart_deltas.repayment_deltas(
                ledger_delta, inserted(_filter_valid_loans(affected_loans_df))
            )
        if claims_delta is not None:
            yield mart_deltas.claim_deltas(
                claims_delta,
                KeySet(claims_delta, "policy_id").pick(txn.read(POLICY_BRANCHES)),
            )


def _publish_mart(txn: Transaction, *metric_deltas: DataFrame) -> None:
    txn.replace(
        MART,
        mart.assemble_mart(txn.replace(TOTALS, mart_deltas.sum_deltas(*metric_deltas))),
    )


def _get_staged_delta(txn: Transaction, spec: TableSpec) -> DataFrame | None:
    delta = JOBS_BY_TABLE[spec].CURRENT.take_delta(txn)
    return None if delta is None else _rename_to_staging_columns(delta, spec)


def _rename_to_staging_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    df = _filter_valid_loans(df) if spec is LOANS else df
    return df.withColumnsRenamed(
        {column: staging.staged_column_name(spec, column) for column in spec.columns}
    )


def _filter_valid_loans(loans_df: DataFrame) -> DataFrame:
    required_columns = [
        "customer_id",
        "branch_id",
        "principal_amount",
        "disbursement_date",
    ]
    return (
        loans_df.where("is_deleted IS NOT TRUE")
        .drop("is_deleted")
        .dropna(subset=required_columns)
    )
