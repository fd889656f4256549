"""Tests for validating and reconciling the operational tables that feed incremental warehouse loads."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from branchtally.jobs import quarantine
from branchtally.jobs.build import build
from branchtally.jobs.quarantine import (
    get_row_destinations,
    incomplete_rows,
    ingest_screened,
)
from branchtally.quality.contracts import contract_report
from branchtally.quality.differences import diff_landing_against_sources, diff_models
from branchtally.quality.suites import run_source_tests
from branchtally.sources.schemas import LOANS, OPERATIONAL_SPECS, TableSpec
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
)

NEXT_DAY = date(2026, 4, 11)


def test_quarantine_cascades_to_dependent_rows(folder_of, store, monkeypatch):
    sources = folder_of(
        lending_branches=[branch(1), branch(2, city="x" * 101)],
        lending_customers=[
            customer(1),
            customer(2, primary_branch_id=2),
            customer(3, full_name=None),
        ],
        lending_loans=[
            loan(1),
            loan(2, customer_id=2),
            loan(3, customer_id=2, application_id=9),
        ],
        lending_repayments=[
            repayment(1),
            repayment(2, loan_id=2),
            repayment(3, status=""),
            *[repayment(4)] * 2,
        ],
        insurance_policy_holders=[holder(1)],
        insurance_policies=[policy(1, status="Active"), policy(2, policy_number="P1")],
        insurance_claims=[claim(1, policy_id=2)],
    )
    for _ in range(2):
        loaded_at = ingest_screened(sources, store, NEXT_DAY)
    assert collect_sorted_rows(
        get_row_destinations(store, loaded_at)
        .where("destination = 'quarantine'")
        .drop("destination")
    ) == [
        ("insurance_claims", 1, "quarantined_parent"),
        ("insurance_policies", 1, "unlisted_status"),
        ("insurance_policies", 2, "repeated_number"),
        ("lending_branches", 2, "too_long"),
        ("lending_customers", 2, "quarantined_parent"),
        ("lending_customers", 3, "missing_value"),
        ("lending_loans", 2, "quarantined_parent"),
        ("lending_loans", 3, "unknown_parent"),
        ("lending_repayments", 2, "quarantined_parent"),
        ("lending_repayments", 3, "unlisted_status"),
        *[("lending_repayments", 4, "repeated_id")] * 2,
    ]
    assert run_source_tests(store.state()).where("NOT passed").isEmpty()

    tables_before = store.state().tables
    monkeypatch.setattr(quarantine, "map_concurrently", None)
    with pytest.raises(TypeError):
        ingest_screened(folder_of(), store, "2026-04-12", incomplete_rows)
    assert store.state().tables == tables_before


def test_landing_diff_reports_changed_and_unmatched_rows(folder_of):
    landing = folder_of(
        lending_customers=[
            customer(1, LOADS[0], full_name="Old"),
            customer(2, LOADS[0]),
            customer(1, LOADS[1]),
        ],
        lending_loans=[loan(1), loan(2), loan(3)],
    )
    sources = folder_of(
        lending_customers=[customer(1)],
        lending_loans=[
            loan(1),
            loan(2, principal_amount=Decimal(130), application_id=7),
            loan(4),
        ],
    )
    tables = {
        name: sources.read(name) for name in ("lending_customers", "lending_loans")
    }
    assert collect_sorted_rows(diff_landing_against_sources(landing, tables)) == [
        ("lending_loans", 2, "changed", "application_id,principal_amount", 30),
        ("lending_loans", 3, "only_in_landing", None, -100),
        ("lending_loans", 4, "only_in_source", None, 100),
    ]


def test_contract_fails_on_missing_column_extra_column_and_duplicate_id(
    spark, folder_of
):
    loans_df = folder_of(lending_loans=[loan(1), loan(1)]).read(LOANS.name)
    source_df = loans_df.drop("loaded_at", "status").withColumn("channel", lit("web"))
    report_df = contract_report(
        spark, {LOANS.name: source_df}, {LOANS.name: OPERATIONAL_SPECS[LOANS.name]}
    )
    assert collect_sorted_rows(
        report_df.where("NOT passed"), "column_name", "schema_state", "repeated_values"
    ) == [
        ("channel", "extra", 0),
        ("loan_id", "ok", 1),
        ("status", "missing", 0),
    ]


@pytest.mark.parametrize(
    "parts", [("", "a", LOANS.fields), ("a", "", LOANS.fields), ("a", "a", ())]
)
def test_table_spec_requires_table_system_and_columns(parts):
    with pytest.raises(ValueError, match="needs a system"):
        TableSpec(*parts)
