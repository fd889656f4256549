"""Tests for the analytics queries on small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from branchtally.analytics import queries as analytics
from branchtally.functions import returns
from branchtally.serving import queries as serving
from tests.tables import (
    LOADS,
    branch,
    claim,
    customer,
    holder,
    loan,
    policy,
    repayment,
    collect_sorted_rows,
    utc,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in range(1, 5))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the shared input tables and return their directory.

    Ann takes out two loans of 100 in February, overpays one in March and is refunded 50 in April.
    Bo has no loans or policies.
    """
    common_fields = {
        "customer_id": 1,
        "branch_id": 1,
        "amount_requested": Decimal(70),
        "loaded_at": LOADS[-1],
    }
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        lending_branches=[branch()],
        lending_customers=[
            *(customer(1, load, national_id="N") for load in LOADS),
            customer(2, LOADS[-1], full_name="Bo"),
        ],
        insurance_policy_holders=[
            holder(1, load, national_id="N") for load in LOADS[1:]
        ],
        lending_loan_applications=[
            {
                "application_id": 1,
                "status": "approved",
                "applied_at": utc("2026-01-29 23:59"),
                **common_fields,
            },
            {
                "application_id": 2,
                "status": "Rejected",
                "applied_at": utc("2026-01-02"),
                **common_fields,
            },
            {
                "application_id": 3,
                "status": "pending",
                "applied_at": utc("2026-02-01"),
                **common_fields,
            },
        ],
        lending_loans=[
            loan(1, application_id=1),
            loan(2, application_id=1, disbursement_date=date(2026, 2, 20)),
        ],
        lending_repayments=[
            repayment(1, paid_at=utc("2026-01-15")),
            repayment(2, amount=Decimal(120)),
            repayment(3, amount=Decimal(-50), paid_at=utc("2026-04-30 23:59")),
            repayment(4, loan_id=2, status="failed"),
            repayment(5, loan_id=2, paid_at=utc("2026-05-01")),
        ],
        insurance_policies=[
            policy(
                coverage_start_date=date(2026, 2, 27),
                coverage_end_date=date(2026, 3, 3),
            )
        ],
        insurance_claims=[
            claim(1),
            claim(2, claim_amount=Decimal(5)),
            claim(3, policy_id=9),
        ],
    )


def test_overpaid_loan_does_not_offset_other_loans_and_can_reopen(spark, folder):
    assert collect_sorted_rows(analytics.month_end_outstanding(spark, folder)) == [
        (1, FEBRUARY, 2, 190),
        (1, MARCH, 1, 100),
        (1, APRIL, 2, 120),
    ]


def test_vintage_counts_early_payments_at_age_zero_and_excludes_future_payments(
    spark, folder
):
    assert collect_sorted_rows(analytics.loan_vintage_curves(spark, folder)) == [
        (FEBRUARY, 0, 2, 200, 10, 10, 0.05),
        (FEBRUARY, 1, 2, 200, 120, 130, 0.65),
        (FEBRUARY, 2, 2, 200, -50, 80, 0.4),
    ]


def test_earned_premium_is_prorated_daily(spark, folder):
    assert collect_sorted_rows(analytics.monthly_loss_ratio(spark, folder)) == [
        ("home", FEBRUARY, 2, 20, 2, 105, 5.25),
        ("home", MARCH, 3, 30, 0, 0, 0),
    ]


def test_application_with_two_loans_counts_as_funded_once(spark, folder):
    assert collect_sorted_rows(analytics.application_funnel(spark, folder)) == [
        (1, JANUARY, 2, 140, 1, 0, 0, 1, 200, 3),
        (1, FEBRUARY, 1, 70, 0, 0, 1, 0, 0, None),
    ]


def test_trailing_totals_span_three_calendar_months(spark, folder):
    series = collect_sorted_rows(serving.rolling_branch_kpis(spark, folder))
    assert len(series) == 28
    assert series[-4:] == [
        (1, JANUARY, 0, 0, 10, 0, None, None, None),
        (1, FEBRUARY, 200, 200, 10, 210, 0.05, 1.05, None),
        (1, MARCH, 0, 200, 130, 210, 0.65, 1.05, None),
        (1, APRIL, 0, 200, 70, 210, 0.35, 1.05, None),
    ]


def test_risk_drill_down_reports_claim_fan_out_in_mart(spark, folder):
    assert collect_sorted_rows(serving.risk_drill_down(spark, folder)) == [
        (1, 1, FEBRUARY, 1, 1, "home", 100, 2, 200),
        (1, 1, FEBRUARY, 2, 1, "home", 5, 2, 10),
    ]


def test_customer_positions_do_not_double_count(spark, folder):
    assert collect_sorted_rows(
        analytics.customer_positions(spark, folder).drop("master_customer_id")
    ) == [
        ("national_id", 2, 200, 90, 1, 50, 2, 105, "both"),
        ("unmatched_lending", 0, 0, 0, 0, 0, 0, 0, "none"),
    ]


def test_loan_yield_raises_when_solver_does_not_converge(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(returns, "MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        analytics.realized_loan_yield(spark, awkward_dir).collect()


def test_match_keys_with_delimiter_collision_are_ambiguous(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        lending_customers=[
            customer(1, phone_number="1|2", full_name="X"),
            customer(2, phone_number="1", full_name="2|X"),
        ],
        insurance_policy_holders=[holder(1, phone_number="1|2", full_name="X")],
    )
    assert collect_sorted_rows(
        analytics.ambiguous_match_keys(spark, tables_dir),
        "match_key",
        "candidate_pairs",
    ) == [("1|2|X", 2)]
