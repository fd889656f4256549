"""Streaming jobs for the loan change data capture (CDC) feed, which is unordered and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from branchtally.functions.amounts import safe_ratio
from branchtally.functions.dates import seconds_between
from branchtally.jobs.current_state import LoanReplica
from branchtally.operators.history import VALID_FROM, VALID_TO
from branchtally.operators.joins import lookup_join
from branchtally.operators.merge import (
    LayeredTable,
    combine_aggregates,
    deduplicate_new_rows,
    batch_range_filter,
    find_existing_keys,
    upsert,
)
from branchtally.operators.sequences import runs
from branchtally.sources.schemas import LOAN_CHANGES
from branchtally.sources.scratch import stash
from branchtally.sources.store import StoreSnapshot, Transaction
from branchtally.streaming.job import StreamJob

CHANGE_ID_COLUMN = LOAN_CHANGES.id_column


class MergeLoans(StreamJob):
    """Maintains a replica of the landing loans table with each loan's most recently loaded row, using soft deletes."""

    MIRROR = LoanReplica("loans_by_load", order=("loaded_at", CHANGE_ID_COLUMN))

    name = "merge_loans"
    feed = LOAN_CHANGES
    tables = {MIRROR.table: ("loan_id",)}

    def prepare(self, txn: Transaction) -> None:
        self.MIRROR.start_from(txn, self.warehouse.landing)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        self.MIRROR.apply(txn, batch_df)

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return self.MIRROR.with_deleted(snapshot)


class LoanStatusHistory(StreamJob):
    """Maintains an SCD Type 2 history of each loan's status, in change log order.

    A late-arriving change can split a version, so the changes are stored too. For each loan in a batch, the history is
    recomputed from the version that contains its earliest new change. A change never reduces the number of versions,
    so the recomputed versions overwrite the old ones by version number.
    """

    LOG = "loan_status_changes"
    HISTORY = LayeredTable("loan_status_history", keys=("loan_id", "version_number"))

    name = "loan_status_history"
    feed = LOAN_CHANGES
    tables = {LOG: (CHANGE_ID_COLUMN,), HISTORY.name: HISTORY.keys}

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        status = when(~col("is_deleted"), col("status")).alias("status")
        changes_df = batch_df.select(
            CHANGE_ID_COLUMN, "loan_id", "is_deleted", status, "committed_at"
        )
        new_changes_df = txn.append(
            self.LOG,
            deduplicate_new_rows(txn, [self.LOG], changes_df, CHANGE_ID_COLUMN),
        )
        if self.HISTORY.name in txn:
            replay_df = stash(self._reopened(txn, new_changes_df))
        else:
            replay_df = new_changes_df.withColumn("versions_kept", lit(0))
        versions_df = runs(
            replay_df,
            "loan_id",
            CHANGE_ID_COLUMN,
            ["is_deleted", "status"],
            "committed_at",
        ).select(
            "loan_id",
            (col("versions_kept") + col("run_number")).alias("version_number"),
            "is_deleted",
            "status",
            col(CHANGE_ID_COLUMN).alias("first_change_id"),
            col("committed_at").alias(VALID_FROM),
            col("next_start").alias(VALID_TO),
        )
        self.HISTORY.add(txn, versions_df)

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return self.HISTORY.read(snapshot)

    def _reopened(
        self, snapshot: StoreSnapshot, new_changes_df: DataFrame
    ) -> DataFrame:
        """Return the logged changes to replay, with ``versions_kept`` counting the unaffected versions before them."""
        in_loan_id_range = batch_range_filter(new_changes_df, "loan_id")
        earliest_df = new_changes_df.groupBy("loan_id").agg(
            F.min(CHANGE_ID_COLUMN).alias("earliest")
        )
        starts_earlier = col("first_change_id") < col("earliest")
        effective_versions_df = (
            self.HISTORY.read(
                snapshot,
                lambda df: lookup_join(
                    df.where(in_loan_id_range), earliest_df, "loan_id"
                ),
            )
            .where(starts_earlier)
            .groupBy("loan_id")
            .agg(
                F.max("first_change_id").alias("since"),
                (F.max("version_number") - 1).alias("versions_kept"),
            )
        )
        replay_starts_df = earliest_df.join(
            effective_versions_df, "loan_id", "left"
        ).select(
            "loan_id",
            coalesce("since", "earliest").alias("since"),
            zeroifnull("versions_kept").alias("versions_kept"),
        )
        replay_starts_df = stash(replay_starts_df, "restarts")
        min_change_id = replay_starts_df.agg(F.min("since")).first()[0]
        candidates_df = snapshot.read(self.LOG).where(
            in_loan_id_range & (col(CHANGE_ID_COLUMN) >= min_change_id)
        )
        return lookup_join(
            candidates_df,
            replay_starts_df,
            "loan_id",
            where=col(CHANGE_ID_COLUMN) >= col("since"),
        )


class ReplicationLag(StreamJob):
    """Tracks replication lag and duplicate deliveries for each load of the CDC feed."""

    SEEN = "seen_loan_changes"
    LOADS = "loan_change_loads"

    name = "replication_lag"
    feed = LOAN_CHANGES
    tables = {SEEN: (CHANGE_ID_COLUMN,), LOADS: ("loaded_at",)}

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        seen_df = find_existing_keys(
            txn, [self.SEEN], batch_df, CHANGE_ID_COLUMN
        ).withColumn("seen", lit(True))
        deliveries_df = stash(
            batch_df.groupBy(
                CHANGE_ID_COLUMN, "is_deleted", "committed_at", "loaded_at"
            )
            .count()
            .join(seen_df, CHANGE_ID_COLUMN, "left")
        )
        is_new = col("seen").isNull()
        lag_seconds = seconds_between("committed_at", "loaded_at")
        metrics = {
            "delivered_rows": (F.sum, col("count")),
            "change_count": (F.sum, is_new.cast("long")),
            "delete_count": (F.sum, (is_new & col("is_deleted")).cast("long")),
            "max_lag_seconds": (F.max, lag_seconds),
            "total_lag_seconds": (F.sum, when(is_new, lag_seconds)),
            "newest_committed_at": (F.max, col("committed_at")),
        }
        batch_metrics_df = deliveries_df.groupBy("loaded_at").agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in metrics.items()
            )
        )
        txn.append(self.SEEN, deliveries_df.where(is_new).select(CHANGE_ID_COLUMN))
        agg_funcs = {name: agg_func for name, (agg_func, _) in metrics.items()}
        upsert(
            txn,
            self.LOADS,
            batch_metrics_df,
            ["loaded_at"],
            combine_aggregates(agg_funcs),
        )

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        mean_lag = safe_ratio(col("total_lag_seconds"), col("change_count"))
        return (
            snapshot.read(self.LOADS)
            .withColumn("total_lag_seconds", mean_lag)
            .withColumnRenamed("total_lag_seconds", "mean_lag_seconds")
        )
