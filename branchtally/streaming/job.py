"""Base class for streaming jobs, with one atomic commit per micro-batch.

Feeds can redeliver rows or deliver them weeks late. A watermark would drop such rows, and without one Spark's state
would grow without bound. Jobs therefore keep their state in the stored tables and access only the part a batch affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from branchtally.operators.frames import empty_frame
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.schemas import TableSpec
from branchtally.sources.scratch import scratch_scope
from branchtally.sources.store import StoreSnapshot, TableStore, Transaction

BATCHES_BETWEEN_COMPACTIONS = 32

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """Applies each micro-batch of a feed to the target tables exactly once. Use a separate store for each job.

    ``tables`` maps each table the job writes to its sort columns. ``warehouse``
    provides any static data the job needs.
    """

    name: ClassVar[str]
    feed: ClassVar[TableSpec]
    tables: ClassVar[Mapping[str, tuple[str, ...]]]

    def __init__(self, warehouse: Warehouse | None = None):
        self.warehouse = warehouse

    def prepare(self, txn: Transaction) -> None:
        """Initialize any state the job needs before its first batch."""

    @abstractmethod
    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the target tables, creating any that do not exist."""

    @abstractmethod
    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        """Return the job's output for downstream consumers."""

    def start(
        self, stream_df: DataFrame, store: TableStore, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its last checkpoint. Trigger every ``interval``, or use ``availableNow`` if unset."""
        with store.transaction() as txn:
            self.prepare(txn)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(partial(self._commit, store))
            .option(
                "checkpointLocation", store.folder.path(f"_checkpoints/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame, store: TableStore) -> DataFrame:
        """Process all available data and return the result, which is empty if no data has ever arrived."""
        self.start(stream_df, store).awaitTermination()
        with store.transaction() as txn:
            if any(table not in txn for table in self.tables):
                self.apply(txn, empty_frame(store.spark, self.feed.schema))
        return self.result(store.state())

    def _commit(self, store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch and record its ID in the same commit, so a batch replayed after a crash is skipped."""
        batch_key = [
            store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        # Spark disables adaptive query execution for streams, but the batch's joins need it to handle skewed keys.
        batch_df.sparkSession.conf.set(
            AQE_ENABLED_KEY, store.spark.conf.get(AQE_ENABLED_KEY)
        )
        with scratch_scope(store.spark), store.transaction() as txn:
            if txn.notes.get(self.name) == batch_key:
                return
            txn.notes[self.name] = batch_key
            self.apply(txn, batch_df)
            if (batch_id + 1) % BATCHES_BETWEEN_COMPACTIONS == 0:
                for table, sort_columns in self.tables.items():
                    txn.compact(table, sort_columns)
