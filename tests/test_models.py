"""Edge-case tests for the warehouse models, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from branchtally.plans import mart
from branchtally.plans.warehouse import Warehouse
from tests.tables import (
    FIRST_LOAD,
    LOADS,
    SECOND_LOAD,
    THIRD_LOAD,
    branch,
    claim,
    customer,
    holder,
    loan,
    policy,
    repayment,
    collect_sorted_rows,
    utc,
)

ID_COLUMNS = ("lending_customer_id", "insurance_policy_holder_id")
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def warehouse_of(folder_of):
    return lambda **tables: Warehouse(folder_of(**tables), date(2026, 4, 10))


def md5_hex(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_duplicates_fall_through_to_next_match_rule(warehouse_of):
    warehouse = warehouse_of(
        lending_customers=[
            customer(n, national_id="N", phone_number="5") for n in (1, 2, 3)
        ],
        insurance_policy_holders=[
            holder(7, national_id="N"),
            holder(8, national_id="other", phone_number="5", full_name=" ann\tLEE"),
        ],
    )
    assert collect_sorted_rows(
        warehouse.identity_resolution,
        *ID_COLUMNS,
        "match_method",
        "national_id",
        "master_customer_id"
    ) == [
        (1, 7, "national_id", "N", md5_hex("nid|N")),
        (2, 8, "phone_and_name", "N", md5_hex("ph|5|ANN LEE")),
        (3, None, "unmatched_lending", "N", md5_hex("len|3")),
    ]


def test_empty_ids_match_but_null_and_cross_load_ids_do_not(warehouse_of):
    later_load = FIRST_LOAD + timedelta(seconds=1)
    warehouse = warehouse_of(
        lending_customers=[
            customer(1),
            customer(2, national_id=""),
            customer(3, national_id="N"),
        ],
        insurance_policy_holders=[
            holder(1),
            holder(2, national_id=""),
            holder(3, later_load, national_id="N"),
        ],
    )
    assert collect_sorted_rows(warehouse.identity_resolution, *ID_COLUMNS) == [
        (None, 1),
        (None, 3),
        (1, None),
        (2, 2),
        (3, None),
    ]


def test_reverted_value_creates_new_scd2_version(warehouse_of):
    fourth_load = utc("2026-04-01 08:15:30.25")
    snapshots = [
        branch(1, load, city=city) for load, city in zip((*LOADS, fourth_load), "AABA")
    ]
    versions_df = warehouse_of(lending_branches=snapshots).dim_branch
    assert collect_sorted_rows(
        versions_df, "version_number", "city", "valid_to_ts", "is_current", "branch_key"
    ) == [
        (1, "A", THIRD_LOAD, False, md5_hex("1|2026-01-10 23:59:59+00")),
        (2, "B", fourth_load, False, md5_hex("1|2026-03-10 23:59:59+00")),
        (3, "A", None, True, md5_hex("1|2026-04-01 08:15:30.25+00")),
    ]


def test_scd2_ignores_null_to_empty_change_and_missing_snapshot(warehouse_of):
    snapshots = [
        customer(1, FIRST_LOAD),
        customer(2, SECOND_LOAD),
        customer(1, THIRD_LOAD, email=""),
    ]
    versions_df = warehouse_of(lending_customers=snapshots).dim_customer
    assert collect_sorted_rows(
        versions_df, "lending_customer_id", "lending_email", "is_current"
    ) == [(1, None, True), (2, None, True)]


def test_fact_uses_new_master_customer_id_without_duplicating_rows(warehouse_of):
    phones = {FIRST_LOAD: "5", SECOND_LOAD: "6"}
    warehouse = warehouse_of(
        lending_branches=[branch()],
        lending_customers=[
            customer(1, load, phone_number=phone) for load, phone in phones.items()
        ],
        insurance_policy_holders=[
            holder(1, load, phone_number=phone) for load, phone in phones.items()
        ],
        lending_loans=[loan()],
        lending_repayments=[
            repayment(1, paid_at=SECOND_LOAD - timedelta(microseconds=1)),
            repayment(2, paid_at=SECOND_LOAD),
        ],
    )
    assert collect_sorted_rows(warehouse.dim_customer, "is_current") == [
        (True,),
        (True,),
    ]
    assert collect_sorted_rows(
        warehouse.fact_repayment, "repayment_id", "customer_key"
    ) == [
        (1, md5_hex(md5_hex("ph|5|ANN LEE") + "|2026-01-10 23:59:59+00")),
        (2, md5_hex(md5_hex("ph|6|ANN LEE") + "|2026-02-10 23:59:59+00")),
    ]


def test_date_only_event_does_not_match_same_day_snapshot(warehouse_of):
    warehouse = warehouse_of(
        lending_branches=[branch()],
        lending_customers=[customer()],
        insurance_policy_holders=[holder()],
        lending_loans=[loan(disbursement_date=FIRST_LOAD.date())],
        insurance_policies=[policy(coverage_start_date=FIRST_LOAD.date())],
    ).resolve_identities_once()
    assert collect_sorted_rows(warehouse.fact_disbursement) == []
    assert collect_sorted_rows(
        warehouse.fact_disbursement_backdated, "loan_id", "is_backdated"
    ) == [(1, True)]
    assert collect_sorted_rows(warehouse.fact_policy, "policy_id", "customer_key") == [
        (1, None)
    ]


def test_insurance_attribution_when_holder_changes_branch(warehouse_of):
    warehouse = warehouse_of(
        lending_customers=[
            customer(1, load, national_id="N", primary_branch_id=b)
            for load, b in zip(LOADS, (1, 2, 2))
        ],
        insurance_policy_holders=[holder(1, load, national_id="N") for load in LOADS],
        insurance_policies=[
            policy(
                1,
                coverage_start_date=date(2026, 1, 31),
                coverage_end_date=date(2026, 3, 1),
            ),
            policy(
                2,
                coverage_start_date=date(2026, 1, 20),
                coverage_end_date=date(2026, 1, 10),
            ),
        ],
        insurance_claims=[claim()],
    )
    claims_df = warehouse.claims
    policies_df = warehouse.policies
    links_df = warehouse.customer_links
    assert collect_sorted_rows(
        mart.monthly_claims(claims_df, policies_df, links_df)
    ) == [(1, FEBRUARY, 100), (2, FEBRUARY, 200)]
    as_of_filing_df = mart.monthly_claims_as_of_filing(
        claims_df, policies_df, warehouse.customer_360
    )
    assert collect_sorted_rows(as_of_filing_df) == [(2, FEBRUARY, 1, 100)]
    assert collect_sorted_rows(
        mart.monthly_active_policies(policies_df, links_df, warehouse.calendar)
    ) == [
        (branch_id, date(2026, month, 1), 1)
        for branch_id in (1, 2)
        for month in (1, 2, 3)
    ]


def test_month_with_only_failed_repayment_has_zero_totals(warehouse_of):
    warehouse = warehouse_of(
        lending_loans=[loan()], lending_repayments=[repayment(status="failed")]
    )
    assert collect_sorted_rows(
        warehouse.resolve_identities_once().branch_monthly_performance
    ) == [(md5_hex("1|2026-03-01"), 1, date(2026, 3, 1), 0, 0, 0, 0, 0, 0)]


def test_denied_claims_count_as_settled(warehouse_of):
    amounts = {"open": 10, "approved": 20, "denied": 30, "closed": 40}
    summary_df = warehouse_of(
        insurance_policies=[policy(1), policy(2)],
        insurance_claims=[
            claim(n, status=status, claim_amount=Decimal(n))
            for status, n in amounts.items()
        ],
    ).policy_claim_summary
    assert collect_sorted_rows(summary_df, "policy_id", *summary_df.columns[-3:]) == [
        (1, 4, 20, 90),
        (2, 0, 0, 0),
    ]


def test_read_resolves_models_by_layer_and_name(warehouse_of):
    warehouse = warehouse_of(lending_loans=[loan()])
    assert collect_sorted_rows(
        warehouse.read("staging.stg_lending_loans"), "loan_status"
    ) == [("active",)]
    for unknown_name in ("marts.stg_lending_loans", "calendar"):
        with pytest.raises(KeyError):
            warehouse.read(unknown_name)


def test_sql_can_use_models_and_shared_functions(awkward):
    statement = """
        SELECT bool_and(normalize_name(full_name) = normalized_full_name), safe_ratio(1, 4), safe_ratio(1, 0)
        FROM stg_lending_customers"""
    assert collect_sorted_rows(
        Warehouse(awkward, date(2026, 4, 10)).sql(statement)
    ) == [(True, 0.25, None)]
