import math
from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit

from branchtally.functions import dates, text
from branchtally.functions.amounts import safe_ratio
from branchtally.functions.keys import surrogate_key
from branchtally.functions.returns import daily_growth_factor
from tests.tables import create_df, collect_sorted_rows, utc


def assert_column_mapping(spark, column_fn, data_type: str, expected: dict) -> None:
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(collect_sorted_rows(input_df, "value", column_fn(col("value"))))
        == expected
    )


def test_normalized_names(spark):
    names = {
        " ann \t\r\n\v\flee ": "ANN LEE",
        "Straße": "STRASSE",
        "zoë åm ": "ZOË ÅM ",
        "a:space:b": "A:SPACE:B",
        "\n": "",
        None: None,
    }
    assert_column_mapping(spark, text.normalize_name, "string", names)
    assert_column_mapping(
        spark, text.normalize_name, "string", {name: name for name in names.values()}
    )


def test_email_pattern(spark):
    # Synthetic addresses, most of them deliberately malformed.
    valid_emails = ["a@b.test", "a.b+c@d.e.test", "a@b..test", "é @b.test"]
    invalid_emails = [
        "",
        "a@b",
        "@b.test",
        "a@.test",
        "a@b.",
        "a@@b.test",
        "a b@c.test",
        "a@b.test\n",
    ]
    expected = (
        dict.fromkeys(valid_emails, True)
        | dict.fromkeys(invalid_emails, False)
        | {None: None}
    )
    assert_column_mapping(
        spark,
        lambda value: text.is_full_match(value, text.EMAIL_PATTERN),
        "string",
        expected,
    )


def test_placeholder_national_ids(spark):
    assert_column_mapping(
        spark,
        text.real_national_id,
        "string",
        {"": None, "000": None, None: None, "010": "010", " 0": " 0"},
    )


def test_timestamps_are_formatted_in_utc_without_trailing_zeros(spark):
    timestamps = [
        "2026-04-10 23:59:59",
        "2025-11-03 08:15:30.25",
        "1969-12-31 23:59:59.000001",
        "2026-04-04 14:30:00",
    ]
    assert_column_mapping(
        spark,
        dates.instant_text,
        "timestamp",
        {utc(ts): f"{ts}+00" for ts in timestamps},
    )


def test_day_and_hour_truncation_rounds_down_before_epoch(spark):
    just_before_epoch = utc("1969-12-31 23:59:59.999999")
    assert_column_mapping(
        spark,
        dates.utc_date,
        "timestamp",
        {just_before_epoch: date(1969, 12, 31), None: None},
    )
    assert_column_mapping(
        spark, dates.utc_hour, "timestamp", {just_before_epoch: utc("1969-12-31 23:00")}
    )
    assert_column_mapping(
        spark, dates.utc_midnight, "date", {date(9999, 12, 31): utc("9999-12-31")}
    )


def test_seconds_between_rounds_down(spark):
    expected = {utc("2026-01-01 00:00:01.9"): 1, utc("2025-12-31 23:59:59.9"): -1}
    assert_column_mapping(
        spark,
        lambda end: dates.seconds_between(lit(utc("2026-01-01")), end),
        "timestamp",
        expected,
    )


def test_weeks_start_on_monday(spark):
    week_starts = {
        date(2026, 4, 12): date(2026, 4, 6),
        date(2026, 4, 13): date(2026, 4, 13),
    }
    assert_column_mapping(
        spark, lambda day: dates.period_start(day, "week"), "date", week_starts
    )


def test_surrogate_key_preserves_null_position(spark):
    keys = {None: md5(b"7||x").hexdigest(), "é": md5("7|é|x".encode()).hexdigest()}
    assert_column_mapping(
        spark, lambda value: surrogate_key(lit(7), value, lit("x")), "string", keys
    )


def test_ratio_is_unrounded_and_null_for_zero_divisor(spark):
    ratios = {Decimal(3): 1 / 3, Decimal(0): None, None: None}
    assert_column_mapping(
        spark,
        lambda divisor: safe_ratio(lit(Decimal("1.00")), divisor),
        "decimal(24,2)",
        ratios,
    )


def solve_by_bisection(principal: float, cash_flows: list[tuple[int, float]]) -> float:
    low, high = -60.0, 60.0
    for _ in range(200):
        rate = (low + high) / 2
        present_value = math.fsum(
            amount * math.exp(min(-day * rate, 600)) for day, amount in cash_flows
        )
        low, high = (rate, high) if present_value > principal else (low, rate)
    return math.exp(low)


def test_growth_factor_matches_bisection_on_extreme_loans(spark):
    loans = [
        (100.0, [(1, 110.0)]),
        (1000.0, [(30 * month, 95.0) for month in range(1, 13)]),
        (0.01, [(1, 1e12)]),
        (1e12, [(1, 0.01)]),
        (1e12, [(1, 1e6), (3_000_000, 0.01)]),
        (100.0, [(1, 99.99), (3_000_000, 1e12)]),
        (1e11, [(1, 1e11), (2_000_000, 1e10)]),
        (1.0, [(4**power, 10.0**power) for power in range(11)]),
        (5e9, [(day, 1e6) for day in range(1, 4000)]),
    ]
    rows = [
        (n, principal, sum(amount for _, amount in cash_flows), cash_flows)
        for n, (principal, cash_flows) in enumerate(loans)
    ]
    loans_df = create_df(
        spark,
        "n int, outlay double, returned double, flows array<struct<day:int,amount:double>>",
        rows,
    )
    actual_rows = collect_sorted_rows(
        loans_df, "n", daily_growth_factor(*map(col, ("outlay", "returned", "flows")))
    )
    assert [factor for _, factor in actual_rows] == pytest.approx(
        [solve_by_bisection(*loan) for loan in loans], rel=1e-12
    )


def test_growth_factor_exceeds_one_iff_repayments_exceed_principal(spark):
    principal = Decimal("999999999990.00")
    rows = [
        (principal + offset, [(100_000, float(principal + offset))])
        for offset in map(Decimal, ("-0.01", "0", "0.01"))
    ]
    loans_df = create_df(
        spark,
        "returned decimal(24,2), flows array<struct<day:int,amount:double>>",
        rows,
    )
    factor_col = daily_growth_factor(lit(principal), col("returned"), col("flows"))
    loss_factor, break_even_factor, gain_factor = (
        factor for _, factor in collect_sorted_rows(loans_df, "returned", factor_col)
    )
    assert loss_factor < break_even_factor == 1 < gain_factor
