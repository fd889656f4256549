"""An incremental build rewrites exactly the affected month partitions of each fact table and matches a full build."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from branchtally.clock import CALENDAR_HORIZON, DEFAULT_RUN_DATE
from branchtally.definitions import render_definition
from branchtally.jobs import loads
from branchtally.jobs.build import CASHFLOW, build
from branchtally.jobs.layout import read_facts_between
from branchtally.plans.warehouse import FACTS
from branchtally.quality import differences
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.schemas import CUSTOMERS
from tests.comparison import assert_matches_sql
from tests.plans import track_write_shuffles, get_scan_metric
from tests.tables import (
    SECOND_LOAD,
    THIRD_LOAD,
    branch,
    claim,
    customer,
    holder,
    loan,
    policy,
    repayment,
    utc,
    write_tables,
)

MONTHS = (2, 3, 4)


@pytest.fixture
def tables():
    """Return source rows with a loan, its repayment, a policy and its claim on the 20th of February, March and April."""
    days = {month: date(2026, month, 20) for month in MONTHS}
    return {
        "lending_branches": [branch(1), branch(2)],
        "lending_customers": [customer(1), customer(2)],
        "insurance_policy_holders": [holder(1), holder(2)],
        "lending_loans": [loan(n, disbursement_date=day) for n, day in days.items()],
        "lending_repayments": [
            repayment(n, loan_id=n, paid_at=utc(str(day))) for n, day in days.items()
        ],
        "insurance_policies": [
            policy(n, coverage_start_date=day, coverage_end_date=day)
            for n, day in days.items()
        ],
        "insurance_claims": [
            claim(n, policy_id=n, filed_at=utc(str(day))) for n, day in days.items()
        ],
    }


@pytest.fixture
def rewritten_by_a_build(spark, store, tables, tmp_path_factory):
    """Return a function that builds from the current source rows and lists each fact's changed month partitions."""

    def get_partitions(fact):
        state = store.state()
        return set(state.partitions(fact).items()) if fact in state else set()

    def run_build(run_date=DEFAULT_RUN_DATE):
        landing_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        partitions_before = list(map(get_partitions, FACTS))
        build(
            ParquetTableSource(spark, landing_dir), store, run_date, keep_unchanged=True
        )
        for model in ("dim_customer", CASHFLOW, *FACTS):
            expected_sql = render_definition(
                model, {"run_day": f"SELECT DATE '{run_date}' AS run_date"}
            )
            assert_matches_sql(
                store.read(model).drop("loaded_at", "month_start_date"),
                expected_sql,
                landing_dir,
            )
        partition_diffs = (
            previous ^ get_partitions(fact)
            for fact, previous in zip(FACTS, partitions_before)
        )
        return [
            sorted({date.fromisoformat(month).month for (_, month), _ in diff})
            for diff in partition_diffs
        ]

    assert run_build() == [list(MONTHS)] * 4
    return run_build


def test_event_and_parent_changes_rewrite_affected_partitions(
    store, tables, rewritten_by_a_build
):
    tables["lending_repayments"][1]["amount"] = Decimal(11)
    tables["lending_repayments"][2]["loaded_at"] += timedelta(days=1)
    tables["insurance_claims"][0]["filed_at"] = utc("2026-05-01")
    assert rewritten_by_a_build() == [[], [3], [], [2, 5]]
    march_df = read_facts_between(
        store, "fact_repayment", date(2026, 3, 1), date(2026, 3, 31)
    )
    assert (
        get_scan_metric(march_df, "numFiles") == 1
        and get_scan_metric(store.read("fact_repayment"), "numFiles") == 3
    )

    tables["lending_loans"][0] |= {
        "branch_id": 2,
        "loaded_at": THIRD_LOAD + timedelta(days=1),
    }
    tables["lending_loans"][1] |= {
        "status": "closed",
        "loaded_at": THIRD_LOAD + timedelta(days=1),
    }
    tables["insurance_policies"][0]["policy_holder_id"] = 2
    assert rewritten_by_a_build() == [[2, 3], [2], [2], [5]]


def test_dimension_version_and_calendar_changes_rewrite_affected_partitions(
    tables, rewritten_by_a_build
):
    # The first change is effective from 10 March. The second affects a holder with no policies.
    tables["lending_customers"].append(customer(1, THIRD_LOAD, full_name="Ann Moss"))
    tables["insurance_policy_holders"].append(
        holder(2, SECOND_LOAD, full_name="Bo Lee")
    )
    assert rewritten_by_a_build() == [[3, 4], [3, 4], [], []]

    tables["lending_customers"].pop()
    tables["insurance_policy_holders"].append(
        holder(1, utc("2026-04-01"), full_name="Bo Lee")
    )
    assert rewritten_by_a_build() == [[3, 4], [3, 4], [4], [4]]

    tables["lending_branches"].append(branch(1, utc("2026-04-01"), city="Barton"))
    assert rewritten_by_a_build(date(2026, 3, 1) + CALENDAR_HORIZON) == [
        [2, 4],
        [2, 4],
        [2],
        [2],
    ]


def test_single_repayment_change_does_not_shuffle_other_months(
    store, tables, rewritten_by_a_build, monkeypatch
):
    loaded_at = THIRD_LOAD + timedelta(days=1)
    days = [utc("2026-05-01") + timedelta(n) for n in range(400)]
    tables["lending_loans"].append(loan(9, loaded_at=loaded_at))
    tables["lending_repayments"] += [
        repayment(100 + n, loan_id=9, paid_at=day) for n, day in enumerate(days)
    ]
    rewritten_by_a_build()
    tables["lending_repayments"][1]["status"] = "failed"
    shuffle_row_counts = track_write_shuffles(monkeypatch)
    assert rewritten_by_a_build() == [[], [3], [], []]
    assert max(shuffle_row_counts) < 20


def test_diff_joins_only_rewritten_partitions(spark, store, monkeypatch):
    def commit_claims(rows, months=None):
        df = spark.createDataFrame(
            rows, "claim_id long, claim_amount long, month string"
        )
        with store.transaction() as txn:
            if months:
                txn.replace_partitions("fact_claim", df, "month", months)
            else:
                txn.replace("fact_claim", df, ["month"])
        return store.state()

    def join_spy(old, new, keys, original_join=differences.old_and_new):
        join_input_counts.append((old.count(), new.count()))
        return original_join(old, new, keys)

    january_rows = [(100 + n, 1, "jan") for n in range(500)]
    before = commit_claims(
        [*january_rows, (1, 10, "feb"), (2, 20, "feb"), (3, 30, "feb"), (4, 40, "mar")]
    )
    # Claim 1 is unchanged, 2 is updated, 3 moves to a new partition, 4 is deleted with its partition, 5 is inserted.
    after = commit_claims(
        [(1, 10, "feb"), (2, 21, "feb"), (3, 30, "apr"), (5, 50, "apr")],
        ["feb", "mar", "apr"],
    )
    join_input_counts = []
    monkeypatch.setattr(differences, "old_and_new", join_spy)
    assert differences.diff_partitions(before, after, "fact_claim").collect() == [
        ("fact_claim", 1, 2, 1, 501)
    ]
    assert differences.diff_partitions(after, after, "fact_claim").collect() == [
        ("fact_claim", 0, 0, 0, 504)
    ]
    assert join_input_counts == [(4, 4), (0, 0)]
