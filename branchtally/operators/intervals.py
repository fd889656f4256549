"""Operations on date intervals, inclusive at both ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, when

from branchtally.clock import Calendar
from branchtally.functions.dates import month_range


def clip_to_calendar(
    intervals: DataFrame, start_col: str, end_col: str, calendar: Calendar
) -> DataFrame:
    """Filter to intervals that overlap the calendar, and add their clipped bounds.

    Adds ``first_day`` and ``last_day``, and the same dates truncated to month as ``first_month`` and
    ``last_month``. Intervals that end before they start are dropped.
    """
    min_date = f"DATE '{calendar.first_day}'"
    max_date = f"DATE '{calendar.last_day}'"
    return intervals.where(
        f"{start_col} <= {end_col} AND {start_col} <= {max_date} AND {end_col} >= {min_date}"
    ).selectExpr(
        "*",
        f"greatest({start_col}, {min_date}) AS first_day",
        f"least({end_col}, {max_date}) AS last_day",
        "trunc(first_day, 'month') AS first_month",
        "trunc(last_day, 'month') AS last_month",
    )


def explode_months(intervals: DataFrame) -> DataFrame:
    """Explode each row into one row per ``month_start_date`` from ``first_month`` to ``last_month``.

    Aggregate by month range first: the number of distinct ranges stays small regardless of the row count.
    """
    return intervals.withColumn(
        "month_start_date", explode(month_range("first_month", "last_month"))
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into continuous spells (gaps and islands).

    Returns the key, ``spell_start``, ``spell_end``, the summed columns, and ``gap_days`` since the previous spell.
    Intervals with the same start date are pre-aggregated before the shuffle, so each window partition has at most
    one row per day regardless of how many intervals the key has.
    """
    sums = [F.sum(column).alias(column) for column in sum_cols]
    daily_df = (
        intervals.where(col(start_col) <= col(end_col))
        .groupBy(key, start_col)
        .agg(F.max(end_col).alias(end_col), *sums)
    )
    window = Window.partitionBy(key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = datediff(start_col, previous_max_end) - 1
    return (
        daily_df.withColumn("gap_days", when(gap_days > 0, gap_days))
        .withColumn("_spell", count("gap_days").over(window))
        .groupBy(key, "_spell")
        .agg(
            F.min(start_col).alias("spell_start"),
            F.max(end_col).alias("spell_end"),
            *sums,
            F.max("gap_days").alias("gap_days"),
        )
        .drop("_spell")
    )
