"""Skew-resistant window operations over ordered events.

A window partitioned by a hot key would sort all of its events in one task. These operators first split the ordering
into blocks of roughly equal size. One window runs within each key and block, and a second window over one summary
row per block propagates results across block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism
from branchtally.sources.scratch import stash

BLOCKS_PER_TASK = 4


def runs(
    events: DataFrame,
    key: str,
    order_col: str,
    state_cols: Sequence[str],
    start_col: str,
) -> DataFrame:
    """Return the first event of each run of consecutive events with equal ``state_cols`` (gaps and islands).

    ``order_col`` must be numeric and unique per key. Adds ``run_number``, starting at 1 per key, and ``next_start``,
    the ``start_col`` value of the key's next run. ``events`` is read twice.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(order_col)
    run_starts = stash(
        _with_blocks(events, col(order_col))
        .withColumn("_state", struct(*state_cols))
        .withColumn(
            "_repeats", col("_state").eqNullSafe(lag("_state").over(block_window))
        )
        .where(~col("_repeats"))
        .withColumns(
            {
                "_position": row_number().over(block_window),
                "_next": lead(start_col).over(block_window),
            }
        ),
        "run-starts",
    )
    cross_block_window = Window.partitionBy(key).orderBy("_block")
    continues_run = col("_continues")
    first_new_start = when(continues_run, col("_first._next")).otherwise(
        col("_first")[start_col]
    )
    block_summaries = (
        run_starts.groupBy(key, "_block")
        .agg(
            count("*").alias("_runs"),
            min_by(struct("_state", start_col, "_next"), order_col).alias("_first"),
            max_by("_state", order_col).alias("_last_state"),
        )
        .withColumn(
            "_continues",
            col("_first._state").eqNullSafe(
                lag("_last_state").over(cross_block_window)
            ),
        )
        .select(
            key,
            "_block",
            continues_run,
            (
                F.sum(col("_runs") - continues_run.cast("int")).over(cross_block_window)
                - col("_runs")
            ).alias("_offset"),
            _next_value(first_new_start, [key], "_block").alias("_next_beyond"),
        )
    )
    return (
        run_starts.join(block_summaries, [key, "_block"])
        .where(~continues_run | (col("_position") > 1))
        .select(
            *events.columns,
            (col("_offset") + col("_position")).alias("run_number"),
            coalesce("_next", "_next_beyond").alias("next_start"),
        )
    )


def join_next_event(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
) -> DataFrame:
    """Join each event to the earliest strictly later candidate with the same keys.

    Ties are broken by the lowest ``value_col``. Adds ``next``, a struct of that candidate's ``ts_col`` and
    ``value_col``, or null if there is none. Keys, timestamps and values must not be null. Both inputs are read more
    than once.
    """
    timeline = _with_blocks(
        union_by_name(
            [events.select(*keys, ts_col), candidates.select(*keys, ts_col, value_col)]
        ),
        unix_micros(ts_col),
    )
    candidate = when(col(value_col).isNotNull(), struct(ts_col, value_col))
    next_in_block = (
        timeline.groupBy(*keys, "_block", ts_col)
        .agg(
            F.min(value_col).alias(value_col),
            bool_or(col(value_col).isNull()).alias("_asked"),
        )
        .select(
            *keys,
            "_block",
            ts_col,
            "_asked",
            _next_value(candidate, [*keys, "_block"], ts_col).alias("_near"),
        )
        .where("_asked")
    )
    next_after_block = (
        timeline.groupBy(*keys, "_block")
        .agg(F.min(candidate).alias("_earliest"))
        .select(
            *keys, "_block", _next_value(col("_earliest"), keys, "_block").alias("_far")
        )
    )
    matches = next_in_block.join(next_after_block, [*keys, "_block"]).select(
        *keys, ts_col, coalesce("_near", "_far").alias("next")
    )
    return lookup_join(events, matches, [*keys, ts_col], "left")


def with_next_timestamp(events: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Add ``next_start``, the key's next timestamp.

    Timestamps must be unique per key. ``events`` is read more than once.
    """
    blocked_df = _with_blocks(events, unix_micros(ts_col))
    block_starts = blocked_df.groupBy(key, "_block").agg(F.min(ts_col).alias("_first"))
    next_after_block = block_starts.select(
        key, "_block", _next_value(col("_first"), [key], "_block").alias("_far")
    )
    next_in_block = lead(ts_col).over(Window.partitionBy(key, "_block").orderBy(ts_col))
    return blocked_df.join(next_after_block, [key, "_block"]).select(
        *events.columns, coalesce(next_in_block, "_far").alias("next_start")
    )


def running_total(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` over the whole table by a numeric ``order_col``.

    The single-partition window processes only one row per block. ``df`` is read more than once.
    """
    blocked_df = _with_blocks(df, col(order_col))
    block_totals = blocked_df.groupBy("_block").agg(F.sum(value_col).alias("_own"))
    offsets = block_totals.select(
        "_block",
        (F.sum("_own").over(Window.orderBy("_block")) - col("_own")).alias("_offset"),
    )
    block_cumsum = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy(order_col)
    )
    return blocked_df.join(offsets, "_block").select(
        *df.columns, (col("_offset") + block_cumsum).alias("running_total")
    )


def _with_blocks(df: DataFrame, position: Column) -> DataFrame:
    """Add ``_block``, a quantile bucket of ``position``. Blocks preserve order and are roughly equal in size."""
    num_blocks = get_target_parallelism(df.sparkSession) * BLOCKS_PER_TASK
    positioned_df = df.withColumn("_place", position.cast("double"))
    quantiles = positioned_df.approxQuantile(
        "_place",
        [block / num_blocks for block in range(1, num_blocks)],
        0.25 / num_blocks,
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return (
        Bucketizer(splits=splits, inputCol="_place", outputCol="_block")
        .transform(positioned_df)
        .drop("_place")
    )


def _next_value(value: Column, keys: Sequence[str], order_col: str) -> Column:
    """Return the first non-null value after the current row.

    Scans in descending order, which takes linear time; a forward-looking frame would be quadratic.
    """
    reverse_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(reverse_window)
