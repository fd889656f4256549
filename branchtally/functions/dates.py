"""Date and timestamp expressions, always in UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    inline,
    lit,
    make_ym_interval,
    month,
    sequence,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from branchtally.clock import Calendar

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# From finest to coarsest. Weeks start on Monday.
GRAINS = ("day", "week", "month", "quarter", "year")


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return month_start(utc_date(instant))


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def month_range(first_month: Column | str, last_month: Column | str) -> Column:
    """Return the month start dates in an inclusive range. ``last_month`` must not precede ``first_month``."""
    return sequence(first_month, last_month, make_ym_interval(months=lit(1)))


def period_start(day: Column, grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return day if grain == "day" else trunc(day, grain)


def explode_periods(day: Column, grains: Sequence[str]) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    return inline(
        array(
            *(
                struct(
                    lit(grain).alias("grain"),
                    period_start(day, grain).alias("period_start"),
                )
                for grain in grains
            )
        )
    )


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def in_calendar(day: Column, calendar: Calendar) -> Column:
    """Check whether a date is in the calendar dimension. Unlike a join, this allows predicate pushdown."""
    return day.between(lit(calendar.first_day), lit(calendar.last_day))


def instant_in_calendar(instant: Column, calendar: Calendar) -> Column:
    """Like ``in_calendar`` for a timestamp, with bounds on the raw column to allow predicate pushdown."""
    end = utc_midnight(date_add(lit(calendar.last_day), 1))
    return (instant >= utc_midnight(lit(calendar.first_day))) & (instant < end)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed between two timestamps, rounded down."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def instant_text(instant: Column | str) -> Column:
    """The instant written like ``2025-11-03 08:15:30.25+00``, with no trailing zeros in the fraction."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return concat(utc_timestamp_ntz.cast("string"), lit("+00"))
