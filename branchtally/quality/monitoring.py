"""Monitoring of load volume and frequency, and column profiling for raw feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lag,
    lead,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType, StructField

from branchtally.functions.dates import seconds_between
from branchtally.functions.sketches import distinct_sketch
from branchtally.operators.frames import union_by_name
from branchtally.quality.suites import MAX_LOAD_AGE


def monitor_loads(
    tables: Mapping[str, DataFrame],
    alert_share: float = 0.5,
    max_gap: timedelta = MAX_LOAD_AGE,
) -> DataFrame:
    """Return one row per table and load, flagging late loads and row counts below ``alert_share`` of the prior load."""
    load_timestamps = union_by_name(
        df.select(lit(name).alias("table_name"), "loaded_at")
        for name, df in tables.items()
    )
    load_window = Window.partitionBy("table_name").orderBy("loaded_at")
    previous_count = lag("row_count").over(load_window)
    gap_seconds = seconds_between(lag("loaded_at").over(load_window), "loaded_at")
    return (
        load_timestamps.groupBy("table_name", "loaded_at")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "previous_row_count": previous_count,
                "gap_seconds": gap_seconds,
                "is_drop": (col("row_count") < previous_count * alert_share).eqNullSafe(
                    True
                ),
                "is_overdue": (gap_seconds >= max_gap.total_seconds()).eqNullSafe(True),
                "is_latest": lead("loaded_at").over(load_window).isNull(),
            }
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and blank counts and an approximate distinct count per column, in one scan per table."""

    def build_column_profile(field: StructField) -> Column:
        column = col(field.name)
        is_blank = (
            trim(column) == "" if isinstance(field.dataType, StringType) else lit(False)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            count_if(is_blank).alias("blank_count"),
            hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
        )

    return union_by_name(
        df.agg(array(*map(build_column_profile, df.schema)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )
