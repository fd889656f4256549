"""Persist streaming query progress, since Spark retains only recent updates and only in memory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from branchtally.operators.frames import literal_rows
from branchtally.sources.store import TableStore
from branchtally.streaming.job import BATCHES_BETWEEN_COMPACTIONS

PROGRESS_TABLE = "stream_progress"
POLL_SECONDS = 5

_PROGRESS_SCHEMA = """
    job: string, stream_id: string, batch_id: bigint, started_at: timestamp, rows_read: bigint, listing_ms: bigint,
    processing_ms: bigint, trigger_ms: bigint
"""


class ProgressLog:
    """Persists one row per job and micro-batch in a separate store under ``parent_store``.

    Spark reports a batch only after it completes, so a crash can lose the last few seconds of records. Records are
    never duplicated. ``rows_read`` counts a row once for each time the job scanned its batch.
    """

    def __init__(self, parent_store: TableStore):
        self._store = TableStore(
            parent_store.spark, parent_store.folder.path("progress")
        )

    def follow(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Record progress for the queries, keyed by job name, until all terminate. If one fails, stop the others."""
        try:
            while pending_queries := [
                query
                for query in queries.values()
                if query.isActive or query.exception()
            ]:
                for query in pending_queries:
                    query.awaitTermination(POLL_SECONDS)
                self.record(queries)
        finally:
            for query in queries.values():
                query.stop()
            self.record(queries)

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Persist progress for batches completed since the last call, whether in this run or an earlier one."""
        with self._store.transaction() as txn:
            records = []
            for job_name, query in queries.items():
                for progress in query.recentProgress:
                    if (
                        "addBatch" in progress.durationMs
                        and progress.batchId > txn.notes.get(query.id, -1)
                    ):
                        txn.notes[query.id] = progress.batchId
                        records.append(_build_progress_record(job_name, progress))
            if records:
                txn.append(
                    PROGRESS_TABLE, literal_rows(txn.spark, records, _PROGRESS_SCHEMA)
                )
                if len(txn.paths(PROGRESS_TABLE)) % BATCHES_BETWEEN_COMPACTIONS == 0:
                    txn.compact(PROGRESS_TABLE, ["started_at"])

    def read(self) -> DataFrame:
        return (
            self._store.read(PROGRESS_TABLE)
            if PROGRESS_TABLE in self._store
            else literal_rows(self._store.spark, [], _PROGRESS_SCHEMA)
        )


def _build_progress_record(job_name: str, progress: StreamingQueryProgress) -> dict:
    return {
        "job": job_name,
        "stream_id": str(progress.id),
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "rows_read": progress.numInputRows,
        "listing_ms": progress.durationMs.get("latestOffset"),
        "processing_ms": progress.durationMs["addBatch"],
        "trigger_ms": progress.durationMs["triggerExecution"],
    }
