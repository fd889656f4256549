"""Monetary aggregations. Sums stay decimal; only ratios are floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

TOTAL_TYPE = "decimal(24,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts or partial totals, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts that match an optional condition, returning zero if there are none."""
    value = col(amount) if isinstance(amount, str) else amount
    return zeroifnull(
        F.sum(value if condition is None else when(condition, value))
    ).cast(TOTAL_TYPE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would round to six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
