"""Bucketed loans and repayments: shuffle-free joins, isolation of the skewed pooled loan, and complete statements."""

from datetime import timedelta
from decimal import Decimal

import pytest

from branchtally.definitions import render_definition
from branchtally.jobs.loan_book import (
    LARGE,
    register_loan_book,
    statements,
    store_loan_book,
)
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.store import TableStore
from tests.comparison import assert_matches_sql
from tests.plans import get_final_plan, get_shuffle_row_counts
from tests.tables import (
    loan,
    repayment,
    collect_sorted_rows,
    settings,
    utc,
    write_tables,
)

POOLED, POOLED_ROWS = 7, 3000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write skewed source tables and return their directory.

    One loan has a third of the repayments, most with the same timestamp. Repayments with a loan ID of 190 or higher
    have no matching loan.
    """
    start = utc("2026-03-01")
    pooled_rows = [
        repayment(-n, loan_id=POOLED, paid_at=start + timedelta(n // 2500))
        for n in range(1, POOLED_ROWS + 1)
    ]
    other_rows = [
        repayment(n, loan_id=10 + n % 190, paid_at=start - timedelta(n % 17))
        for n in range(6000)
    ]
    for index, row in enumerate(pooled_rows + other_rows):
        row.update(
            amount=Decimal(index % 9 - 1),
            status=("completed", "completed", "failed")[index % 3],
        )
    loans = [loan(loan_id, customer_id=loan_id // 2) for loan_id in range(190)]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        lending_loans=loans,
        lending_repayments=pooled_rows + other_rows,
    )


@pytest.fixture(scope="module")
def book(spark, tables, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("book")))
    store_loan_book(ParquetTableSource(spark, tables), store, "book", buckets=6)
    return store


def test_statements_match_sql_definition(spark, tables, book):
    assert_matches_sql(
        statements(spark, "book"), render_definition("loan_statements"), tables
    )


def test_all_rows_and_columns_are_stored(spark, tables, book):
    assert_matches_sql(spark.table("book.loans"), "FROM lending_loans", tables)
    assert_matches_sql(
        spark.table("book.repayments"), "FROM lending_repayments", tables
    )


def test_new_session_joins_and_groups_by_loan_without_shuffle(spark, book):
    new_session = spark.newSession()
    register_loan_book(
        TableStore(new_session, book.folder.location).state(), "book_again"
    )
    from_clause = (
        "FROM book_again.ordinary_repayments JOIN book_again.loans USING (loan_id)"
    )
    with settings(new_session, NO_BROADCAST_CONF):
        plan = get_final_plan(
            new_session.sql(
                f"SELECT loan_id, customer_id, sum(amount) {from_clause} GROUP BY ALL"
            )
        )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_only_pooled_loan_is_shuffled_and_blocks_are_balanced(spark, book):
    block_counts = collect_sorted_rows(
        book.read(LARGE).groupBy("loan_id", "block").count(), "loan_id", "count"
    )
    assert len(block_counts) == 6 and all(
        loan_id == POOLED and row_count < POOLED_ROWS / 3
        for loan_id, row_count in block_counts
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            POOLED_ROWS
            <= sum(get_shuffle_row_counts(statements(spark, "book")))
            < POOLED_ROWS + 250
        )


def test_statement_has_expected_balances_after_loan_book_overwrite(
    spark, folder_of, store
):
    store_loan_book(
        folder_of(lending_loans=[loan(1)], lending_repayments=[repayment(9)]),
        store,
        "small_book",
    )
    payments = [
        repayment(4, paid_at=utc("2020-01-01"), amount=Decimal(30)),
        repayment(1, status="Completed"),
        repayment(2, amount=Decimal(80)),
        repayment(3, amount=Decimal(-5)),
        repayment(5, loan_id=3),
    ]
    store_loan_book(
        folder_of(lending_loans=[loan(1), loan(2)], lending_repayments=payments),
        store,
        "small_book",
    )
    entries = collect_sorted_rows(
        statements(spark, "small_book"), "entry_number", "repayment_id", "balance_after"
    )
    assert entries == [(1, 4, 70), (2, 1, 70), (3, 2, -10), (4, 3, -5)]
