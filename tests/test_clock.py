from datetime import UTC, date, datetime, timedelta

import pytest

from branchtally.clock import Calendar, load_stamp
from tests.tables import utc


@pytest.mark.parametrize(
    "logical_date, stamp",
    [
        ("2026-04-11", "2026-04-11 23:59:59"),
        (date(2026, 4, 11), "2026-04-11 23:59:59"),
        ("2026-04-11T08:00:00Z", "2026-04-11 08:00"),
        ("2026-04-11T01:00:00.25+07:00", "2026-04-10 18:00:00.25"),
        (" 2026-04-11 08:00 ", "2026-04-11 08:00"),
    ],
)
def test_converts_logical_date_to_utc_timestamp(logical_date, stamp):
    assert load_stamp(logical_date) == utc(stamp)


@pytest.mark.parametrize("nothing", [None, ""])
def test_missing_logical_date_defaults_to_current_time(nothing):
    assert abs(load_stamp(nothing) - datetime.now(UTC)) < timedelta(seconds=5)


@pytest.mark.parametrize(
    "bad",
    ["yesterday", "2026-02-30", "20260411", "11/04/2026", "2026-04-11T25:00", 20260411],
)
def test_rejects_invalid_logical_date(bad):
    with pytest.raises(ValueError, match="not a logical date"):
        load_stamp(bad)


def test_calendar_spans_800_days_before_and_after_run_date():
    assert Calendar.around(date(2026, 4, 10)) == Calendar(
        date(2024, 1, 31), date(2028, 6, 18)
    )
