from branchtally.quality.contracts import contract_report
from branchtally.quality.suites import history_gate, run_source_tests, scan_landing
from branchtally.sources.schemas import BRANCHES, LOANS
from tests.tables import (
    LOADS,
    THIRD_LOAD,
    branch,
    claim,
    customer,
    create_df,
    holder,
    loan,
    policy,
    repayment,
    collect_sorted_rows,
)


def test_contract_report_validates_schema_and_data(spark):
    rows = [(1, "x" * 121, None, 0), (1, "😀" * 120, "Aston", 0)]
    tables = {
        "branches": create_df(
            spark, "branch_id int, branch_name string, city string, floor int", rows
        ),
        "undeclared": create_df(spark, "id long", []),
    }
    report_df = contract_report(
        spark, tables, {"branches": BRANCHES.operational(), "absent": LOANS}
    )
    assert collect_sorted_rows(report_df.where("table_name <> 'absent'")) == [
        ("branches", "branch_id", "wrong_type", 0, 1, 0, 0, False),
        ("branches", "branch_name", "ok", 0, 0, 0, 1, False),
        ("branches", "city", "ok", 1, 0, 0, 0, False),
        ("branches", "floor", "extra", 0, 0, 0, 0, False),
        ("branches", "opened_at", "missing", 0, 0, 0, 0, False),
        ("undeclared", "id", "extra", 0, 0, 0, 0, False),
    ]
    assert collect_sorted_rows(
        report_df.where("table_name = 'absent'"), "schema_state"
    ) == [("missing",)] * len(LOANS.fields)


def test_history_gate_requires_multiple_snapshots_of_an_id_in_both_tables(folder_of):
    landing = folder_of(
        lending_branches=[branch(1, load) for load in LOADS],
        lending_customers=[
            customer(customer_id, load) for customer_id, load in enumerate(LOADS)
        ],
    )
    assert collect_sorted_rows(history_gate(landing)) == [
        ("lending_branches", 3, 3, True, False),
        ("lending_customers", 3, 1, False, False),
    ]
    assert (
        collect_sorted_rows(
            history_gate(folder_of()), "batch_count", "max_rows_per_id", "passed"
        )
        == [(0, 0, False)] * 2
    )


def test_suites_report_nulls_and_duplicate_keys(folder_of):
    landing = folder_of(
        lending_branches=[branch(1, THIRD_LOAD)] * 2,
        lending_customers=[customer(1, load) for load in LOADS],
        insurance_policy_holders=[holder(1, THIRD_LOAD, full_name=None)],
        lending_loans=[loan()],
        lending_repayments=[repayment()] * 3,
        insurance_policies=[policy()],
        insurance_claims=[claim()],
    )
    source_results = collect_sorted_rows(run_source_tests(landing))
    assert len(source_results) == 47
    assert [row[:4] for row in source_results if not row[4]] == [
        ("insurance_policy_holders", "not_null", "full_name", 1),
        ("lending_branches", "unique_combination", "branch_id", 1),
        ("lending_repayments", "unique", "repayment_id", 1),
    ]
    scan_results = collect_sorted_rows(scan_landing(landing, THIRD_LOAD))
    assert len(scan_results) == 81
    assert [row[:4] for row in scan_results if not row[4]] == [
        ("insurance_policy_holders", "missing", "full_name", 1),
        ("lending_branches", "duplicate", "branch_id", 1),
        ("lending_loan_applications", "freshness", "loaded_at", None),
        ("lending_loan_applications", "minimum", "amount_requested", None),
        ("lending_repayments", "duplicate", "repayment_id", 1),
    ]
