"""Incremental jobs are idempotent and produce the same result however the input is split across runs."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from branchtally.clock import DEFAULT_RUN_DATE
from branchtally.definitions import render_definition
from branchtally.jobs import current_state, incremental, policy_extract
from branchtally.plans.warehouse import Warehouse
from tests.awkward import DAILY_LOAD_TIMESTAMPS, SNAPSHOT_TIMESTAMPS
from tests.comparison import assert_matches_sql
from tests.tables import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    customer,
    holder,
    loan,
    repayment,
    collect_sorted_rows,
    utc,
)


def test_customer_dimension_loads_snapshots_incrementally(awkward, awkward_dir, store):
    for cutoff in (SNAPSHOT_TIMESTAMPS[1], SNAPSHOT_TIMESTAMPS[3], None):
        incremental.extend_customer_dimension(awkward, store, cutoff)
    assert_matches_sql(
        incremental.read_customer_dimension(store.state()),
        render_definition("dim_customer"),
        awkward_dir,
    )
    tables_before = store.state().tables
    incremental.extend_customer_dimension(awkward, store)
    assert store.state().tables == tables_before


def test_repayments_are_aggregated_exactly_once(awkward, awkward_dir, store):
    for cutoff in (
        DAILY_LOAD_TIMESTAMPS[0],
        DAILY_LOAD_TIMESTAMPS[2] + timedelta(microseconds=1),
        None,
    ):
        incremental.update_repayment_totals(awkward, store, cutoff)
    assert incremental.update_repayment_totals(awkward, store).isEmpty()
    assert_matches_sql(
        incremental.read_repayment_totals(store.state()),
        render_definition("monthly_repayments"),
        awkward_dir,
    )


def test_latest_snapshot_accepts_late_rows_and_corrections(folder_of, store):
    def extend_dimension(**tables) -> set[str]:
        source = folder_of(**tables)
        incremental.extend_customer_dimension(source, store)
        rebuilt_df = Warehouse(source, DEFAULT_RUN_DATE).dim_customer
        assert collect_sorted_rows(
            incremental.read_customer_dimension(store.state())
        ) == collect_sorted_rows(rebuilt_df)
        return set(store.read(incremental.CUSTOMER_VERSION_STARTS).inputFiles())

    first_snapshot = [customer(1, FIRST_LOAD), customer(2, FIRST_LOAD)]
    second_snapshot = [
        customer(1, SECOND_LOAD, full_name="Typo"),
        customer(3, SECOND_LOAD, national_id="N"),
    ]
    late_holders = [holder(1, SECOND_LOAD, national_id="N")]
    initial_files = extend_dimension(lending_customers=first_snapshot)
    assert initial_files < extend_dimension(
        lending_customers=first_snapshot + second_snapshot
    )
    assert initial_files < extend_dimension(
        lending_customers=first_snapshot + second_snapshot,
        insurance_policy_holders=late_holders,
    )
    assert initial_files < extend_dimension(
        lending_customers=[*first_snapshot, customer(1, SECOND_LOAD)],
        insurance_policy_holders=late_holders,
    )


def test_reloaded_repayments_adjust_totals_by_delta(folder_of, store):
    def update_totals(second_repayment: dict) -> list[tuple]:
        source = folder_of(
            lending_loans=[loan()],
            lending_repayments=[repayment(1, loaded_at=FIRST_LOAD), second_repayment],
        )
        delta_df = incremental.update_repayment_totals(source, store)
        rebuilt_df = Warehouse(source, DEFAULT_RUN_DATE).monthly_repayments
        assert collect_sorted_rows(
            incremental.read_repayment_totals(store.state())
        ) == collect_sorted_rows(rebuilt_df)
        return collect_sorted_rows(
            delta_df, "added_rows", "added_amount", "repayment_amount"
        )

    assert update_totals(repayment(2, loaded_at=FIRST_LOAD)) == [(2, 20, 20)]
    assert update_totals(repayment(2, loaded_at=SECOND_LOAD)) == []
    corrected = repayment(
        2, loaded_at=THIRD_LOAD, paid_at=utc("2026-02-01"), amount=Decimal(7)
    )
    assert update_totals(corrected) == [(-1, -10, 10), (1, 7, 7)]
    assert update_totals(repayment(2, loaded_at=THIRD_LOAD, status="failed")) == [
        (-1, -7, 0),
        (1, 0, 10),
    ]


def test_customers_are_upserted_batch_by_batch(awkward, awkward_dir, store):
    for loaded_at in (*SNAPSHOT_TIMESTAMPS, SNAPSHOT_TIMESTAMPS[-1]):
        current_state.upsert_customers(
            awkward.read("lending_customers").where(col("loaded_at") == loaded_at),
            store,
        )
    assert_matches_sql(
        store.read("lending_customers"),
        render_definition("upsert_customers"),
        awkward_dir,
    )


def test_out_of_order_changes_do_not_restore_deleted_loans(awkward, awkward_dir, store):
    change_log_df = awkward.read("loan_changes")
    for batch_filter in ("change_id > 5e11", "change_id <= 5e11", "change_id < 7e11"):
        loans_df = current_state.apply_loan_changes(
            change_log_df.where(batch_filter), awkward, store
        )
    assert_matches_sql(loans_df, render_definition("apply_loan_changes"), awkward_dir)


def test_appended_repayments_keep_original_load_timestamp(folder_of, store):
    batch_df = folder_of(lending_repayments=[repayment()]).read("lending_repayments")
    assert current_state.append_repayments(batch_df, store, "2026-04-11").appended
    assert not current_state.append_repayments(batch_df, store, "2026-04-12").appended
    assert collect_sorted_rows(store.read("lending_repayments"), "loaded_at") == [
        (utc("2026-04-11 23:59:59"),)
    ]


def test_quarantine_stores_original_text_without_duplicates(awkward, store):
    lines_df = awkward.read("policy_extract")
    for _ in range(2):
        rejected_df = policy_extract.conform_extract(
            lines_df, store, "2026-04-11"
        ).where("NOT accepted")
    quarantined_rows = collect_sorted_rows(
        store.read(policy_extract.QUARANTINED_LINES), "line_id", "original.*"
    )
    assert (
        quarantined_rows
        == collect_sorted_rows(lines_df.join(rejected_df, "line_id", "left_semi"))
        != []
    )
