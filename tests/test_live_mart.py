"""The mart maintained with signed deltas matches a full rebuild after every load and processes only affected rows."""

import json
from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import lit

from branchtally.clock import DEFAULT_FEED_DATE
from branchtally.definitions import render_definition
from branchtally.operators import deltas, joins, merge
from branchtally.operators.deltas import Ledger, TrackedTable
from branchtally.sources.files import ParquetTableSource
from branchtally.streaming.live_mart import LiveMart
from tests.comparison import assert_matches_sql
from tests.plans import track_write_shuffles, get_shuffle_row_counts
from tests.tables import (
    TABLE_SPECS,
    branch,
    claim,
    customer,
    create_df,
    holder,
    loan,
    policy,
    repayment,
    collect_sorted_rows,
    settings,
    utc,
    write_table,
)

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
NOW = utc("2026-05-01")


class FeedSimulator:
    """Simulate streaming feeds by appending Parquet files to a landing directory on each load."""

    def __init__(self, spark, landing_dir, store, **initial_rows):
        self._folder = landing_dir
        self._store = store
        self._positions = count(1)
        for name in TABLE_SPECS:
            write_table(
                landing_dir / f"{name}.parquet" / "0.parquet",
                name,
                initial_rows.get(name, ()),
            )
        self._tables = ParquetTableSource(spark, str(landing_dir))

    def load(self, loans=(), repayments=(), claims=(), run_date=DEFAULT_FEED_DATE):
        """Append feed rows and return the updated mart, asserting it matches its SQL definition over all loaded data."""
        defaults = {
            "is_deleted": False,
            "committed_at": NOW,
            "loaded_at": NOW,
            "published_at": NOW,
        }
        for name, rows in (
            ("loan_changes", loans),
            ("repayment_events", repayments),
            ("claim_messages", claims),
        ):
            if rows_with_ids := [
                {TABLE_SPECS[name].id_column: next(self._positions), **defaults, **row}
                for row in rows
            ]:
                write_table(
                    self._folder
                    / f"{name}.parquet"
                    / f"{next(self._positions)}.parquet",
                    name,
                    rows_with_ids,
                )
        mart_df = LiveMart(self._tables, self._store, run_date).catch_up(
            self._tables.stream
        )
        expected_sql = render_definition(
            "stream_feeds_to_mart", {"run_day": f"SELECT DATE '{run_date}' AS run_date"}
        )
        assert_matches_sql(mart_df, expected_sql, self._folder)
        return {(row[1], row[2]): row[3:] for row in collect_sorted_rows(mart_df)}


def deleted(loan_id: int) -> dict:
    return {"loan_id": loan_id, "is_deleted": True}


def make_claim_message(claim_id: int, amount: str, filed_date: date) -> dict:
    payload = {
        "policy_id": 1,
        "claim_amount": amount,
        "status": "open",
        "filed_at": f"{filed_date}T08:00:00Z",
    }
    return {"claim_id": claim_id, "payload": json.dumps(payload)}


def test_mart_handles_reassigned_deleted_and_late_arriving_loans(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(deltas, "MAX_LEDGER_WRITES", 3)
    monkeypatch.setattr(merge, "MAX_LAYERS", 3)
    feeds = FeedSimulator(
        spark,
        tmp_path / "tables",
        store,
        lending_branches=[branch(1), branch(2)],
        lending_customers=[customer(1, national_id="A")],
        insurance_policy_holders=[holder(1, national_id="A")],
        insurance_policies=[policy(1)],
        insurance_claims=[claim(1)],
        lending_loans=[loan(1), loan(2)],
        lending_repayments=[repayment(1)],
    )
    # Loan 1 changes branch and gets another repayment in the same load. The customer still counts as a cross-sell
    # through loan 2. Loan 3 has not arrived yet.
    assert feeds.load(
        [loan(1, branch_id=2)],
        [repayment(2), repayment(3, loan_id=3, amount=Decimal(7))],
    ) == {
        (1, FEBRUARY): (100, 1, 0, 1, 100, 1),
        (2, FEBRUARY): (100, 1, 0, 0, 0, 0),
        (2, MARCH): (0, 0, 20, 0, 0, 0),
    }
    # The cross-sell's last qualifying loan is deleted, a stale change is ignored, and the claim is refiled in March.
    loan_changes = [deleted(2), loan(1, change_id=0)]
    assert feeds.load(
        loan_changes,
        [repayment(1, status="failed")],
        [make_claim_message(1, "5.00", MARCH)],
    ) == {
        (1, FEBRUARY): (0, 0, 0, 1, 0, 0),
        (1, MARCH): (0, 0, 0, 0, 5, 0),
        (2, FEBRUARY): (100, 1, 0, 0, 0, 0),
        (2, MARCH): (0, 0, 10, 0, 0, 0),
    }
    # Branch 2 has no rows left, and the late-arriving loan joins to its previously unmatched repayment.
    assert feeds.load([deleted(1), loan(3)]) == {
        (1, FEBRUARY): (100, 1, 0, 1, 0, 1),
        (1, MARCH): (0, 0, 7, 0, 5, 0),
    }
    # Years later, February is outside the calendar range. That range does not filter repayments or claims.
    assert feeds.load([], [repayment(4, loan_id=3)], run_date=date(2030, 1, 1)) == {
        (1, MARCH): (0, 0, 17, 0, 5, 0)
    }


def test_small_load_shuffles_only_rows_of_affected_loans(
    spark, tmp_path, store, monkeypatch
):
    person_ids = range(1, 1001)
    feeds = FeedSimulator(
        spark,
        tmp_path / "tables",
        store,
        lending_branches=[branch(1), branch(2)],
        lending_customers=[customer(i, national_id=str(i)) for i in person_ids],
        insurance_policy_holders=[holder(i, national_id=str(i)) for i in person_ids],
        insurance_policies=[policy(i, policy_holder_id=i) for i in person_ids],
        insurance_claims=[claim(i, policy_id=i) for i in person_ids],
        lending_loans=[loan(i, customer_id=i) for i in person_ids],
        lending_repayments=[repayment(i, loan_id=i % 1000 + 1) for i in range(5000)],
    )
    feeds.load()
    shuffle_row_counts = track_write_shuffles(monkeypatch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feeds.load(
            [loan(1, branch_id=2), deleted(1000)],
            [repayment(0, loan_id=2), repayment(4999, loan_id=999)],
            [
                make_claim_message(1, "5.00", MARCH),
                make_claim_message(1000, "6.00", MARCH),
            ],
        )
    assert 0 < max(shuffle_row_counts) < 20


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_tracked_table_returns_net_delta_across_batches(
    spark, store, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    table = TrackedTable("a", ("id",), ("position",))
    schema = "id long, value string, position long"
    with store.transaction() as txn:
        initial_rows = [(1, "x", None), (2, "x", 5), (3, "x", 5), (9, "x", None)]
        table.add(txn, create_df(spark, schema, initial_rows))
        assert collect_sorted_rows(table.take_delta(txn)) == [
            (*row, 1) for row in initial_rows
        ]
        table.add(
            txn, create_df(spark, schema, [(1, "y", 1), (2, "late", 4), (4, "new", 2)])
        )
        table.add(txn, create_df(spark, schema, [(1, None, 3), (3, "x", 5)]))
        expected_rows = [
            (1, None, 3),
            (2, "x", 5),
            (3, "x", 5),
            (4, "new", 2),
            (9, "x", None),
        ]
        assert collect_sorted_rows(table.read(txn)) == expected_rows
        assert collect_sorted_rows(table.take_delta(txn)) == [
            (1, None, 3, 1),
            (1, "x", None, -1),
            (4, "new", 2, 1),
        ]
        assert (
            table.take_delta(txn) is None
            and collect_sorted_rows(table.read(txn)) == expected_rows
        )


def test_layered_table_read_shuffles_only_upserted_keys(spark, store):
    table = merge.LayeredTable("a", ("id",))
    with store.transaction() as txn:
        table.add(txn, spark.range(10_000).withColumn("value", lit("x")))
        table.add(txn, create_df(spark, "id long, value string", [(7, "y")]))
    assert sum(get_shuffle_row_counts(table.read(store.state()))) == 2


def test_ledger_key_exists_while_reference_count_is_positive(spark, store):
    ledger = Ledger("a", ("id",), "uses")

    def post_entries(*entries):
        with store.transaction() as txn:
            return collect_sorted_rows(
                ledger.post_references(
                    txn, create_df(spark, "id long, uses long", entries)
                )
            )

    with store.transaction() as txn:
        ledger.open(txn, create_df(spark, "id long, uses long", [(1, 2)]))
    assert post_entries((1, -1), (2, 3), (3, 0)) == [(2, 1)]
    assert post_entries((1, -1), (2, -2)) == [(1, -1)]
    assert post_entries() == [] and collect_sorted_rows(
        ledger.balances(store.state())
    ) == [(2, 1)]
