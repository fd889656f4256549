"""Logical dates and the reporting calendar. Jobs take time as an argument, so reruns are deterministic."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

# The default business date for named queries, and the date of the next load.
DEFAULT_RUN_DATE = date(2026, 4, 10)
DEFAULT_LOAD_DATE = DEFAULT_RUN_DATE + timedelta(days=1)
DEFAULT_FEED_DATE = date(2026, 6, 10)

CALENDAR_HORIZON = timedelta(days=800)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

LogicalDate = str | date | datetime | None

_DATE_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")
_DATETIME_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}.*")


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 UTC on the given date, the timestamp used for daily loads."""
    return datetime.combine(day, time(23, 59, 59), UTC)


def load_stamp(logical_date: LogicalDate = None) -> datetime:
    """Convert a logical date to a UTC load timestamp.

    A date resolves to the end of that day, an ISO timestamp is used as given (UTC unless it has an offset), and
    an empty value resolves to the current time. Anything else raises ``ValueError``.
    """
    value = (
        _parse_date_or_datetime(logical_date.strip())
        if isinstance(logical_date, str)
        else logical_date
    )
    if value is None:
        return datetime.now(UTC)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, date):
        return end_of_day(value)
    raise ValueError(f"{logical_date!r} is not a logical date")


def _parse_date_or_datetime(text: str) -> date | datetime | None:
    if not text:
        return None
    error_message = (
        f"{text!r} is not a logical date; use yyyy-MM-dd or an ISO 8601 instant"
    )
    try:
        if _DATE_PATTERN.fullmatch(text):
            return date.fromisoformat(text)
        if _DATETIME_PATTERN.fullmatch(text):
            return datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(error_message) from error
    raise ValueError(error_message)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range for which the warehouse records facts."""

    first_day: date
    last_day: date

    @classmethod
    def around(cls, run_date: date) -> Calendar:
        return cls(run_date - CALENDAR_HORIZON, run_date + CALENDAR_HORIZON)
