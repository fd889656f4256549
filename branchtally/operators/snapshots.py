"""Changes between full snapshots, where a record's absence means that it was deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from branchtally.operators.history import VALID_FROM, VALID_TO
from branchtally.sources.scratch import stash


def snapshot_changes(
    snapshots: DataFrame, key: str, stamp: str, compared: Sequence[str]
) -> DataFrame:
    """A change feed: the key, the stamp, ``change_type`` and, for an update, ``changed_columns``."""
    by_key = Window.partitionBy(key).orderBy(stamp)
    differences = (
        when(~col(c).eqNullSafe(lag(c).over(by_key)), lit(c)) for c in compared
    )
    rows = _with_absence_flags(snapshots, key, stamp).withColumn(
        "_differs", concat_ws(",", *differences)
    )

    def change(at: str, change_type, changed_columns):
        return struct(
            col(at).alias(stamp),
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )

    is_update = ~col("_appears") & (col("_differs") != "")
    in_this_load = change(
        stamp,
        when(col("_appears"), "insert").when(is_update, "update"),
        when(is_update, col("_differs")),
    )
    in_next_load = change(
        "_next_load", when(col("_vanishes"), "delete"), lit(None).cast("string")
    )
    return rows.select(key, inline(array(in_this_load, in_next_load))).dropna(
        subset="change_type"
    )


def history_with_deletes(
    snapshots: DataFrame, key: str, stamp: str, tracked: Sequence[str]
) -> DataFrame:
    """One version per unbroken run of snapshots with equal values, ended as ``changed`` or ``deleted``."""
    by_key = Window.partitionBy(key).orderBy(stamp)
    state = struct(*tracked)
    starts = col("_starts")
    vanishes = col("_vanishes")
    edges = (
        _with_absence_flags(snapshots, key, stamp)
        .withColumn(
            "_starts", col("_appears") | ~state.eqNullSafe(lag(state).over(by_key))
        )
        .where(starts | vanishes)
    )
    # The edge after a version's first row is either the next version or the last row before a delete.
    deleted_at = when(vanishes, col("_next_load")).otherwise(
        lead(when(~starts, col("_next_load"))).over(by_key)
    )
    next_edge = lead(stamp).over(by_key)
    ended = edges.withColumns(
        {
            VALID_TO: coalesce(deleted_at, next_edge),
            "end_reason": when(deleted_at.isNotNull(), "deleted").when(
                next_edge.isNotNull(), "changed"
            ),
        }
    )
    return ended.where(starts).select(
        key,
        row_number().over(by_key).cast("long").alias("version_number"),
        *tracked,
        col(stamp).alias(VALID_FROM),
        VALID_TO,
        "end_reason",
    )


def _with_absence_flags(snapshots: DataFrame, key: str, stamp: str) -> DataFrame:
    """Mark the rows whose key is absent from the load before, and from the load after."""
    by_load = Window.orderBy(stamp)
    # One row per load. Stashed, it has a known size, so the snapshots are not shuffled to meet it.
    loads = stash(
        snapshots.select(stamp)
        .distinct()
        .withColumns(
            {
                "_load": row_number().over(by_load),
                "_next_load": lead(stamp).over(by_load),
            }
        ),
        "loads",
    )
    by_key = Window.partitionBy(key).orderBy(stamp)
    return snapshots.join(loads, stamp).withColumns(
        {
            "_appears": ~lag("_load").over(by_key).eqNullSafe(col("_load") - 1),
            "_vanishes": ~lead(stamp).over(by_key).eqNullSafe(col("_next_load")),
        }
    )
