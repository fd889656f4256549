"""Incremental view maintenance: table changes as signed rows, used to update aggregates without a full recompute.

A *delta* has a table's columns plus a ``weight``: 1 for an insert and -1 for a delete. An update is one of each.
Filters and lookups apply to a delta just as they do to the table, while sums and counts are multiplied by the weight
(Gupta, Mumick and Subrahmanian, 1993).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, zeroifnull

from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import KeySet
from branchtally.operators.merge import LayeredTable, latest_per_key
from branchtally.sources.scratch import stash
from branchtally.sources.store import StoreSnapshot, Transaction, Transform

WEIGHT = "weight"
MAX_LEDGER_WRITES = 32


def inserted(rows: DataFrame, weight: int = 1) -> DataFrame:
    """Return a delta that inserts each row ``weight`` times."""
    return rows.withColumn(WEIGHT, lit(weight).cast("long"))


def consolidate_delta(delta: DataFrame, *columns: str) -> DataFrame:
    """Sum the weights by ``columns`` and drop zero totals. Updates that only affect other columns cancel out."""
    return (
        delta.groupBy(*columns).agg(F.sum(WEIGHT).alias(WEIGHT)).where(col(WEIGHT) != 0)
    )


def difference(before: DataFrame, after: DataFrame, *columns: str) -> DataFrame:
    """Return the delta from ``before`` to ``after`` over the given columns."""
    return consolidate_delta(
        union_by_name(
            [inserted(before.select(*columns), -1), inserted(after.select(*columns))]
        ),
        *columns,
    )


@dataclass(frozen=True)
class TrackedTable(LayeredTable):
    """A layered table with change tracking. Requires a single integer key and an ``order``."""

    @property
    def _unreported(self) -> str:
        return f"{self.name}_unreported"

    @property
    def _overlays(self) -> tuple[str, ...]:
        return (*super()._overlays, self._unreported)

    def add(self, txn: Transaction, rows: DataFrame) -> None:
        if self.name not in txn:
            txn.adopt(self.name, [], rows.schema)
        txn.append(self._unreported, rows)

    def take_delta(self, txn: Transaction) -> DataFrame | None:
        """Consume the batches added since the last call and return their net delta, or ``None`` if there were none.

        Only stored rows matching the incoming keys are shuffled. Superseded late rows and duplicates have no effect.
        """
        if self._unreported not in txn:
            return None
        incoming = txn.read(self._unreported)
        txn.forget(self._unreported)
        stored = (
            KeySet(incoming, *self.keys)
            .pick(self._all_rows(txn))
            .withColumn("_stored", lit(True))
        )
        row_struct = struct(*incoming.columns)
        sort_key = struct(*self.order)
        delta = stash(
            union_by_name([stored, incoming])
            .groupBy(*self.keys)
            .agg(
                max_by(row_struct, when(col("_stored"), sort_key)).alias("old"),
                max_by(row_struct, sort_key).alias("new"),
            )
            .where("NOT old <=> new")
            .selectExpr(f"stack(2, old, -1L, new, 1L) AS (version, {WEIGHT})")
            .where("version IS NOT NULL")
            .select("version.*", WEIGHT),
            "delta",
        )
        super().add(txn, latest_per_key(incoming, self.keys, self.order))
        return delta


@dataclass(frozen=True)
class Ledger:
    """Running totals by key, stored as appended signed entries so that write cost depends only on batch size.

    The ``count`` column sums to the number of source rows for a key, and the key exists while that sum is non-zero.
    Every ``MAX_LEDGER_WRITES`` writes, the entries are compacted into their balances.
    """

    name: str
    keys: tuple[str, ...]
    count: str

    def open(self, txn: Transaction, balances: DataFrame) -> DataFrame:
        """Overwrite the ledger with ``balances`` and return the stored rows."""
        return txn.replace(self.name, balances.sortWithinPartitions(*self.keys))

    def post(self, txn: Transaction, entries: DataFrame) -> DataFrame:
        """Append entries and return only the newly stored rows."""
        appended = txn.append(self.name, entries)
        if len(txn.paths(self.name)) >= MAX_LEDGER_WRITES:
            self.open(txn, self.balances(txn))
        return appended

    def balances(
        self, snapshot: StoreSnapshot, key_filter: Transform = lambda rows: rows
    ) -> DataFrame:
        """Return the totals for each existing key. ``key_filter`` can prune keys before the shuffle."""
        entries = key_filter(snapshot.read(self.name))
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in entries.dtypes
            if name not in self.keys
        )
        return entries.groupBy(*self.keys).agg(*sums).where(col(self.count) != 0)

    def post_references(self, txn: Transaction, entries: DataFrame) -> DataFrame:
        """Append entries and return the delta of the key set: 1 for each added key and -1 for each removed key.

        Used to maintain a distinct count incrementally. The first key column must be an integer.
        """
        previous_entries = txn.read(self.name)
        appended = self.post(txn, entries)
        matching_entries = (
            KeySet(appended, self.keys[0])
            .pick(previous_entries)
            .withColumn("_before", col(self.count))
        )
        exists_after, exists_before = (
            (zeroifnull(F.sum(count_col)) > 0).cast("long")
            for count_col in (self.count, "_before")
        )
        grouped = union_by_name([matching_entries, appended]).groupBy(*self.keys)
        return grouped.agg((exists_after - exists_before).alias(WEIGHT)).where(
            col(WEIGHT) != 0
        )
