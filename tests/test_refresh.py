"""Tests for the end-to-end jobs: step order, failure handling and resuming interrupted runs."""

from datetime import date

import pytest

from branchtally.definitions import render_definition
from branchtally.jobs import backfill
from branchtally.jobs.queries import backfill_mart
from branchtally.jobs.refresh import Refresh
from branchtally.jobs.steps import StepRole, Step, run_steps
from branchtally.operators.checks import ChecksFailed
from branchtally.plans.warehouse import MART, Warehouse
from branchtally.sources.schemas import LANDING_SPECS
from branchtally.sources.store import TableStore
from tests.comparison import assert_matches_sql
from tests.tables import (
    FIRST_LOAD,
    LOADS,
    branch,
    customer,
    loan,
    repayment,
    collect_sorted_rows,
)


@pytest.fixture
def sources(folder_of):
    """Return source tables that are valid except for a repayment with an unknown loan ID, which fails one source test."""
    return folder_of(
        lending_branches=[branch()],
        lending_customers=[customer()],
        lending_loans=[loan()],
        lending_repayments=[repayment(1), repayment(2, loan_id=9)],
    )


def format_step_outcomes(report) -> str:
    return " ".join(step.outcome for step in report.steps)


def make_failing_step(error: BaseException):
    def run(*_, **__):
        raise error

    return run


@pytest.mark.parametrize(
    "role, run, expected",
    [
        (StepRole.WRITE, lambda: 3, "passed passed"),
        (StepRole.ADVICE, lambda: 3, "warned passed"),
        (StepRole.TEST, lambda: 3, "failed passed"),
        (StepRole.GATE, lambda: 3, "failed skipped"),
        (StepRole.WRITE, make_failing_step(ChecksFailed("refused")), "failed skipped"),
    ],
)
def test_step_outcome_depends_on_role_and_result(store, role, run, expected):
    report = run_steps(
        store,
        "run",
        [Step("first", role, run), Step("second", StepRole.GATE, lambda: 0)],
    )
    assert format_step_outcomes(report) == expected
    assert (
        report.passed
        == store.state().notes["last_run"]["passed"]
        == ("failed" not in expected)
    )


def test_completed_writes_are_skipped_only_when_resuming_same_run(store):
    results = iter(range(1, 9))
    write_step = Step("write", StepRole.WRITE, lambda: next(results))

    def simulate_interrupted_run(name: str) -> None:
        with pytest.raises(OSError):
            run_steps(
                store,
                name,
                [
                    write_step,
                    Step("stop", StepRole.ACTION, make_failing_step(OSError())),
                ],
            )

    simulate_interrupted_run("monday")
    assert run_steps(store, "monday", [write_step]).steps[0].figure == 1
    assert run_steps(store, "monday", [write_step]).steps[0].figure == 2
    simulate_interrupted_run("monday")
    assert run_steps(store, "tuesday", [write_step]).steps[0].figure == 4


def test_insufficient_history_stops_daily_refresh_before_build(
    spark, sources, store, tmp_path
):
    report = Refresh(
        sources, TableStore(spark, str(tmp_path / "new")), store, "2026-04-11"
    ).daily()
    assert format_step_outcomes(report) == "passed failed skipped skipped skipped"
    assert MART not in store
    assert (
        collect_sorted_rows(store.read("history_gate_results"), "batch_count", "passed")
        == [(1, False)] * 2
    )


def test_backfill_matches_point_in_time_mart(spark, awkward_dir):
    history_df = backfill_mart(spark, awkward_dir)
    for day in ("2026-02-09", "2026-03-11"):
        as_of = {
            table: f"SELECT * FROM main.{table} WHERE loaded_at <= '{day} 23:59:59+00'"
            for table in LANDING_SPECS
        }
        as_of["run_day"] = f"SELECT DATE '{day}' AS run_date"
        expected_sql = f"SELECT DATE '{day}' AS run_date, * EXCLUDE (branch_month_sk) FROM ({render_definition(MART, as_of)})"
        assert_matches_sql(
            history_df.where(f"run_date = '{day}'"), expected_sql, awkward_dir
        )


def test_backfill_resumes_and_overwrites_only_requested_dates(
    folder_of, store, monkeypatch
):
    first_date = date(2026, 2, 1)
    second_date = date(2026, 3, 1)
    original_resolve = Warehouse.resolve_identities_once

    def run_backfill(repayment_count: int, *dates: date) -> list[tuple]:
        landing = folder_of(
            lending_loans=[loan(loaded_at=FIRST_LOAD)],
            lending_repayments=[
                repayment(n, loaded_at=FIRST_LOAD) for n in range(repayment_count)
            ],
        )
        backfill.backfill_mart(landing, store, dates)
        return collect_sorted_rows(
            store.read(backfill.MART_HISTORY), "run_date", "repayment_amount"
        )

    def fail_on_second_date(warehouse: Warehouse) -> Warehouse:
        if warehouse.run_date == second_date:
            raise OSError
        return original_resolve(warehouse)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "resolve_identities_once", fail_on_second_date)
        run_backfill(1, first_date, second_date)
    assert run_backfill(2, second_date, first_date) == [
        (first_date, 10),
        (second_date, 20),
    ]
    assert run_backfill(3, first_date) == [(first_date, 30), (second_date, 20)]
