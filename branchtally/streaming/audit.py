"""Ingest the raw feeds as they arrive and write an audit record for every micro-batch.

Batch metrics are observed during the write that stores the rows, and the audit record is part of the same commit.
The audit log is therefore always consistent with the raw tables, regardless of when the job is stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, timestamp_micros, unix_micros

from branchtally.operators.checks import listed_rows
from branchtally.operators.frames import literal_rows, union_by_name
from branchtally.operators.observed import ObservedMetrics
from branchtally.sources import schemas
from branchtally.sources.store import StoreSnapshot, TableStore, Transaction
from branchtally.streaming.job import StreamJob
from branchtally.streaming.progress import ProgressLog

RAW, AUDIT_LOG = "raw", "audit_log"

_AUDIT_RECORD_SCHEMA = """
    feed: string, stream_id: string, batch_id: bigint, duration_ms: bigint, row_count: bigint, missing_id_rows: bigint,
    unlisted_rows: bigint, min_amount: decimal(14,2), newest_at: bigint
"""


class AuditedLoad(StreamJob):
    """Appends a feed unchanged and runs non-blocking data quality checks against the ``subject`` table's contract."""

    subject: ClassVar[schemas.TableSpec]
    arrival: ClassVar[str] = "published_at"

    def __init_subclass__(cls) -> None:
        cls.name = cls.feed.name
        cls.tables = {RAW: (cls.feed.id_column,), AUDIT_LOG: ("batch_id",)}

    def prepare(self, txn: Transaction) -> None:
        if RAW not in txn:
            txn.adopt(RAW, [], self.feed.schema)
            txn.adopt(AUDIT_LOG, [], _create_audit_df(txn).schema)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        start_time = time.monotonic()
        observation = ObservedMetrics(batch_df, self.figures())
        txn.append(RAW, observation.rows)
        stream_id, batch_id = txn.notes[self.name]
        record = {
            "feed": self.name,
            "stream_id": stream_id,
            "batch_id": batch_id,
            **observation.figures(),
        }
        record["duration_ms"] = round(1000 * (time.monotonic() - start_time))
        txn.append(AUDIT_LOG, _create_audit_df(txn, record))

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return (
            snapshot.read(AUDIT_LOG)
            if AUDIT_LOG in snapshot
            else _create_audit_df(snapshot)
        )

    def figures(self) -> dict[str, Column]:
        metrics = {
            "missing_id_rows": count_if(col(self.subject.id_column).isNull()),
            "newest_at": unix_micros(F.max(self.arrival)),
        }
        if "status" in self.feed.columns:
            metrics["unlisted_rows"] = expr(
                listed_rows("status", self.subject.field("status").allowed).measure
            )
            metrics["min_amount"] = F.min(self.subject.money_column)
        return metrics


class LoanChangeLoad(AuditedLoad):
    feed, subject, arrival = schemas.LOAN_CHANGES, schemas.LOANS, "loaded_at"


class RepaymentEventLoad(AuditedLoad):
    feed, subject = schemas.REPAYMENT_EVENTS, schemas.REPAYMENTS


class ClaimMessageLoad(AuditedLoad):
    """Ingests claim messages without parsing the payloads, so the status and amount checks do not apply."""

    feed, subject = schemas.CLAIM_MESSAGES, schemas.CLAIMS


class FeedAudit:
    """Runs the three audited loads concurrently, each in its own store under ``store``."""

    def __init__(self, store: TableStore):
        self._root = store
        self._loads = (LoanChangeLoad(), RepaymentEventLoad(), ClaimMessageLoad())

    def store_of(self, feed_name: str) -> TableStore:
        """Return the store that holds a feed's ``raw`` and ``audit_log`` tables."""
        return TableStore(self._root.spark, self._root.folder.path(feed_name))

    def run(
        self, read_stream: Callable[[str], DataFrame], interval: str | None = None
    ) -> None:
        """Resume all three feeds. Trigger every ``interval`` until interrupted, or use ``availableNow`` if unset."""
        with ExitStack() as stack:
            queries = {}
            for load in self._loads:
                queries[load.name] = load.start(
                    read_stream(load.name), self.store_of(load.name), interval
                )
                stack.callback(queries[load.name].stop)
            ProgressLog(self._root).follow(queries)

    def log(self) -> DataFrame:
        """Return one audit record per feed and committed batch. Safe to read at any time, from any session."""
        return union_by_name(
            load.result(self.store_of(load.name).state()) for load in self._loads
        )

    def batches(self) -> DataFrame:
        """Return the audit log joined to Spark's batch timings, which are null if they were lost in a crash."""
        return self.log().join(
            ProgressLog(self._root).read().drop("job"),
            ["stream_id", "batch_id"],
            "left",
        )

    def totals(self) -> DataFrame:
        """Return one row of totals per feed, including feeds with no data, using only the audit log."""
        count_columns = ("row_count", "missing_id_rows", "unlisted_rows")
        zero_count_records = (
            {"feed": load.name, "row_count": 0}
            | {column: 0 for column in count_columns if column in load.figures()}
            for load in self._loads
        )
        grouped = union_by_name(
            [self.log(), _create_audit_df(self._root, *zero_count_records)]
        ).groupBy("feed")
        min_max_aggs = F.min("min_amount").alias("min_amount"), F.max(
            "newest_at"
        ).alias("newest_at")
        return grouped.agg(
            *(F.sum(column).alias(column) for column in count_columns), *min_max_aggs
        )


def _create_audit_df(store: StoreSnapshot | TableStore, *records: dict) -> DataFrame:
    return literal_rows(store.spark, records, _AUDIT_RECORD_SCHEMA).withColumn(
        "newest_at", timestamp_micros("newest_at")
    )
