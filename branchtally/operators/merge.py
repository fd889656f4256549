"""Keyed writes to stored tables: upserts, high-water-mark merges and appends that enforce key uniqueness.

Tables are written sorted by key, so a batch of recent keys touches few files and only those are rewritten. Use a
``LayeredTable`` when batch keys are spread across the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import IntegralType, TimestampType

from branchtally.clock import EPOCH, MICROSECOND
from branchtally.operators.frames import max_timestamp, union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import StoreSnapshot, Transaction, Transform

MAX_LAYERS = 32

# Takes the stored rows, the incoming rows and the key columns, and returns the rows to write.
ConflictResolver = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls lowest. Each task deduplicates before the shuffle."""
    value_columns = [column for column in rows.columns if column not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*rows.columns)


def incoming_wins(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Resolve conflicts by overwriting every column with the incoming value, including nulls."""
    return stored.join(incoming, list(keys), "left_anti").unionByName(incoming)


def latest_wins(*order: str) -> ConflictResolver:
    """Build a resolver that keeps the latest row by ``order``, so batches can be late, replayed or split arbitrarily."""
    return lambda stored, incoming, keys: latest_per_key(
        stored.unionByName(incoming), keys, order
    )


def combine_aggregates(
    aggregates: Mapping[str, Callable[[str], Column]],
) -> ConflictResolver:
    """Build a resolver that merges stored and incoming partial aggregates using each column's aggregate function."""
    return lambda stored, incoming, keys: (
        stored.unionByName(incoming)
        .groupBy(*keys)
        .agg(
            *(agg_func(column).alias(column) for column, agg_func in aggregates.items())
        )
    )


def upsert(
    txn: Transaction,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    resolver: ConflictResolver = incoming_wins,
    order: Sequence[str] | None = None,
) -> None:
    """Insert new keys and merge existing ones using ``resolver``. Keys in ``rows`` must be unique and non-null.

    Rewritten rows are sorted by ``order``, which defaults to the keys.
    """
    order = order or keys
    if table not in txn:
        txn.replace(table, rows.sort(*order))
        return
    with scratch_scope(txn.spark):
        incoming = stash(rows, "incoming")
        in_range = batch_range_filter(incoming, keys[0])
        txn.rewrite(
            table,
            affected=lambda stored: stored.where(in_range).join(
                incoming, list(keys), "left_semi"
            ),
            update=lambda stored: resolver(stored, incoming, keys).sort(*order),
        )


@dataclass(frozen=True)
class LayeredTable:
    """A keyed merge-on-read table whose write cost depends only on batch size, regardless of key distribution.

    Each batch is appended as a layer on top of the base table. Reads return the latest row per key by ``order``, or
    by write order if it is unset. Every ``MAX_LAYERS`` batches, the layers are compacted into the base in one merge.
    """

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    @property
    def _layers(self) -> str:
        return f"{self.name}_layers"

    @property
    def _overlays(self) -> tuple[str, ...]:
        return (self._layers,)

    @property
    def _precedence(self) -> tuple[str, ...]:
        return self.order or ("_revision",)

    def add(self, txn: Transaction, rows: DataFrame) -> None:
        """Add a batch with unique keys, creating the table if it does not exist."""
        if self.name not in txn:
            self.replace(txn, rows)
            return
        txn.append(self._layers, self._numbered(txn, rows))
        if len(txn.paths(self._layers)) >= MAX_LAYERS:
            self.fold(txn)

    def replace(self, txn: Transaction, rows: DataFrame) -> None:
        txn.replace(self.name, self._numbered(txn, rows))
        for table in self._overlays:
            txn.forget(table)

    def fold(self, txn: Transaction) -> None:
        if self._layers in txn:
            latest_df = latest_per_key(
                txn.read(self._layers), self.keys, self._precedence
            )
            upsert(txn, self.name, latest_df, self.keys, latest_wins(*self._precedence))
            txn.forget(self._layers)

    def read(
        self, snapshot: StoreSnapshot, key_filter: Transform | None = None
    ) -> DataFrame:
        """Return the latest row per key. ``key_filter`` can prune keys before deduplication.

        Without a filter, only keys present in the layers are deduplicated, and all other rows pass through unchanged.
        """
        overlays = [
            snapshot.read(table) for table in self._overlays if table in snapshot
        ]
        if key_filter:
            rows = key_filter(self._all_rows(snapshot))
            rows = (
                latest_per_key(rows, self.keys, self._precedence) if overlays else rows
            )
        elif overlays:
            base_df = snapshot.read(self.name)
            updates_df = union_by_name(overlays)
            matched_df = lookup_join(
                base_df, updates_df.select(*self.keys), self.keys, "left_semi"
            )
            unmatched_df = lookup_join(
                base_df, updates_df.select(*self.keys), self.keys, "left_anti"
            )
            rows = union_by_name(
                [
                    unmatched_df,
                    latest_per_key(
                        union_by_name([matched_df, updates_df]),
                        self.keys,
                        self._precedence,
                    ),
                ]
            )
        else:
            rows = snapshot.read(self.name)
        return rows.drop("_revision")

    def _all_rows(self, snapshot: StoreSnapshot) -> DataFrame:
        return union_by_name(
            snapshot.read(table)
            for table in (self.name, *self._overlays)
            if table in snapshot
        )

    def _numbered(self, txn: Transaction, rows: DataFrame) -> DataFrame:
        if self.order:
            return rows
        revision_key = f"{self.name}_revision"
        txn.notes[revision_key] = txn.notes.get(revision_key, 0) + 1
        return rows.withColumn("_revision", lit(txn.notes[revision_key]))


def merge_newer(
    txn: Transaction,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    watermark_col: str,
    full_refresh: bool = False,
) -> None:
    """Upsert the source rows that are strictly newer than the table's high-water mark.

    An initial load or a full refresh writes all rows. Incremental runs skip rows at or before the high-water
    mark and never delete rows.
    """
    if full_refresh or table not in txn:
        txn.replace(table, source.sort(*keys))
        return
    incremental_df = source.where(
        col(watermark_col) > lit(max_timestamp(txn.read(table), watermark_col) or EPOCH)
    )
    if not incremental_df.isEmpty():
        upsert(txn, table, incremental_df, keys)


@dataclass(frozen=True)
class AppendResult:
    offered_rows: int
    clashing_ids: int

    @property
    def appended(self) -> bool:
        return self.clashing_ids == 0


def append_unique(
    txn: Transaction, table: str, rows: DataFrame, key: str
) -> AppendResult:
    """Append all rows, or none if any key is duplicated in the batch or already exists in the table."""
    with scratch_scope(txn.spark):
        incoming = stash(rows, "offered")
        existing_keys = find_existing_keys(txn, [table], incoming, key).withColumn(
            "_known", lit(True)
        )
        key_counts = incoming.groupBy(key).count().join(existing_keys, key, "left")
        result = AppendResult(
            *key_counts.selectExpr(
                "zeroifnull(sum(count))", "count_if(count > 1 OR _known)"
            ).first()
        )
        if result.appended and (result.offered_rows or table not in txn):
            txn.append(table, incoming)
    return result


def find_existing_keys(
    snapshot: StoreSnapshot, tables: Iterable[str], batch: DataFrame, key: str
) -> DataFrame:
    """Return the stored keys that could conflict with the batch. Files outside the batch's key range are skipped."""
    key_dfs = [
        snapshot.read(table).select(key) for table in tables if table in snapshot
    ]
    return (
        union_by_name(key_dfs).where(batch_range_filter(batch, key))
        if key_dfs
        else batch.select(key).limit(0)
    )


def deduplicate_new_rows(
    snapshot: StoreSnapshot, tables: Iterable[str], batch: DataFrame, key: str
) -> DataFrame:
    """Deduplicate the batch and drop keys already in ``tables``. Assumes rows with the same key are identical."""
    return batch.distinct().join(
        find_existing_keys(snapshot, tables, batch, key), key, "left_anti"
    )


def batch_range_filter(
    batch: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a range predicate from the batch's literal min and max values, so that scans can skip files.

    Timestamp bounds are widened by ``margin``. Columns that are neither integers nor timestamps are not filtered.
    """
    data_type = batch.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return col(column).between(*batch.agg(F.min(column), F.max(column)).first())
    if isinstance(data_type, TimestampType):
        margin_micros = margin // MICROSECOND
        bounds = batch.agg(
            unix_micros(F.min(column)) - margin_micros,
            unix_micros(F.max(column)) + margin_micros,
        ).first()
        return col(column).between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        )
    return lit(True)
