"""Streaming jobs for payment attempts. Each deduplicates on ``event_id``, however often or late an event arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_micros, when

from branchtally.clock import MICROSECOND
from branchtally.functions.amounts import total, sum_or_zero
from branchtally.functions.dates import utc_hour
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.operators.merge import (
    combine_aggregates,
    deduplicate_new_rows,
    batch_range_filter,
    upsert,
)
from branchtally.operators.sequences import join_next_event
from branchtally.plans import facts
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.schemas import REPAYMENT_EVENTS, REPAYMENTS
from branchtally.sources.scratch import stash
from branchtally.sources.store import StoreSnapshot, Transaction
from branchtally.streaming.job import StreamJob

EVENT_ID_COLUMN = REPAYMENT_EVENTS.id_column


class LandRepayments(StreamJob):
    """Lands events that satisfy the repayment data contract and quarantines the rest with a rejection reason."""

    LANDED = "landed_repayment_events"
    QUARANTINE = "repayment_event_quarantine"

    name = "land_repayments"
    feed = REPAYMENT_EVENTS
    tables = {LANDED: (EVENT_ID_COLUMN,), QUARANTINE: (EVENT_ID_COLUMN,)}

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        reason = (
            when(
                greatest(*(col(column).isNull() for column in self.feed.columns)),
                "missing_value",
            )
            .when(~_has_status(*REPAYMENTS.field("status").allowed), "unlisted_status")
            .when(col("amount") < 0, "negative_amount")
        )
        events_df = stash(
            deduplicate_new_rows(
                txn, self.tables, batch_df, EVENT_ID_COLUMN
            ).withColumn("reason", reason)
        )
        txn.append(self.QUARANTINE, events_df.dropna(subset="reason"))
        self.land(txn, events_df.where(col("reason").isNull()).drop("reason"))

    def land(self, txn: Transaction, events_df: DataFrame) -> None:
        txn.append(self.LANDED, events_df)

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        destinations = {"landing": self.LANDED, "quarantine": self.QUARANTINE}
        return union_by_name(
            snapshot.read(table).withColumn("destination", lit(destination))
            for destination, table in destinations.items()
        )


class RepaymentFacts(StreamJob):
    """Builds intraday fact rows from events, keyed like the batch fact table using dimensions as of job startup."""

    FACTS = "fact_repayment_intraday"

    name = "repayment_facts"
    feed = REPAYMENT_EVENTS
    tables = {FACTS: (EVENT_ID_COLUMN,)}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._loans = stash(
            facts.loan_spans(warehouse.loans, warehouse.customer_versions), "loan-spans"
        )
        self._branches = facts.branch_spans(warehouse.dim_branch)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        events_df = deduplicate_new_rows(txn, self.tables, batch_df, EVENT_ID_COLUMN)
        facts_df = facts.add_payment_dimension_keys(
            events_df, self._loans, self._branches, self.warehouse.calendar
        ).select(
            EVENT_ID_COLUMN,
            "repayment_id",
            "payment_date_key",
            "branch_key",
            "customer_key",
            "loan_id",
            "branch_id",
            "paid_at",
            col("amount").alias("repayment_amount"),
            col("status").alias("repayment_status"),
        )
        txn.append(self.FACTS, facts_df)

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return snapshot.read(self.FACTS)


class HourlyRepayments(StreamJob):
    """Maintains totals per branch and hour. Late events update their event-time hour, with no limit on lateness."""

    COUNTED = "counted_repayment_events"
    TOTALS = "hourly_repayments"

    name = "hourly_repayments"
    feed = REPAYMENT_EVENTS
    tables = {COUNTED: (EVENT_ID_COLUMN,), TOTALS: ("hour_start", "branch_id")}

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = batch_df.dropna(subset=["loan_id", "paid_at"]).drop("repayment_id")
        events_df = txn.append(
            self.COUNTED,
            deduplicate_new_rows(txn, [self.COUNTED], valid_df, EVENT_ID_COLUMN),
        )
        event_hour = utc_hour("paid_at")
        batch_totals_df = (
            lookup_join(
                events_df,
                self.warehouse.loans.select("loan_id", "branch_id"),
                "loan_id",
            )
            .groupBy("branch_id", event_hour.alias("hour_start"))
            .agg(
                count("*").alias("event_count"),
                count_if(_has_status("failed")).alias("failed_count"),
                sum_or_zero("amount", _has_status("completed")).alias(
                    "completed_amount"
                ),
                count_if(utc_hour("published_at") > event_hour).alias("late_count"),
            )
        )
        agg_funcs = {
            "event_count": F.sum,
            "failed_count": F.sum,
            "completed_amount": total,
            "late_count": F.sum,
        }
        upsert(
            txn,
            self.TOTALS,
            batch_totals_df,
            self.tables[self.TOTALS],
            combine_aggregates(agg_funcs),
        )

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return snapshot.read(self.TOTALS)


class FailedPaymentRecovery(StreamJob):
    """Matches each failed payment to the first successful one with the same loan and amount within ``RETRY_WINDOW``.

    Either event may arrive first, so all attempts are stored and each batch reprocesses the failures it could affect.
    """

    ATTEMPTS = "payment_attempts"
    RECOVERIES = "failed_payment_recoveries"
    RETRY_WINDOW = timedelta(hours=24)

    name = "failed_payment_recovery"
    feed = REPAYMENT_EVENTS
    tables = {ATTEMPTS: (EVENT_ID_COLUMN,), RECOVERIES: (EVENT_ID_COLUMN,)}

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        join_keys = ["loan_id", "amount"]
        window_micros = self.RETRY_WINDOW // MICROSECOND
        paid_at_micros = unix_micros("paid_at")
        eligible_df = batch_df.where(_has_status("failed", "completed")).select(
            EVENT_ID_COLUMN, *join_keys, "paid_at", "status"
        )
        has_history = self.ATTEMPTS in txn
        attempts_df = txn.append(
            self.ATTEMPTS,
            deduplicate_new_rows(
                txn, [self.ATTEMPTS], eligible_df.dropna(), EVENT_ID_COLUMN
            ),
        )
        failures_df = attempts_df.where(_has_status("failed"))
        if has_history:
            time_bounds_df = attempts_df.groupBy(*join_keys).agg(
                F.min(paid_at_micros).alias("earliest"),
                F.max(paid_at_micros).alias("latest"),
            )
            in_retry_window = paid_at_micros.between(
                col("earliest") - window_micros, col("latest") + window_micros
            )
            candidates_df = txn.read(self.ATTEMPTS).where(
                batch_range_filter(attempts_df, "paid_at", self.RETRY_WINDOW)
            )
            attempts_df = stash(
                lookup_join(
                    candidates_df, time_bounds_df, join_keys, where=in_retry_window
                )
            )
            failures_df = attempts_df.where(
                _has_status("failed") & (paid_at_micros <= col("latest"))
            )

        joined_df = join_next_event(
            failures_df,
            attempts_df.where(_has_status("completed")),
            join_keys,
            "paid_at",
            EVENT_ID_COLUMN,
        )
        recovery = when(
            unix_micros("next.paid_at") - paid_at_micros <= window_micros, col("next")
        )
        outcomes_df = joined_df.select(
            EVENT_ID_COLUMN,
            *join_keys,
            "paid_at",
            recovery[EVENT_ID_COLUMN].alias("recovery_event_id"),
            recovery["paid_at"].alias("recovered_at"),
        )
        upsert(txn, self.RECOVERIES, outcomes_df, [EVENT_ID_COLUMN])

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return snapshot.read(self.RECOVERIES)


def _has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)
