"""Test that the binned as-of join matches brute force and checks few candidates per event, even on long histories."""

import random
from bisect import bisect_right
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchtally.analytics.loan_states import join_loan_state_at_payment
from branchtally.clock import DEFAULT_RUN_DATE, MICROSECOND
from branchtally.definitions import render_definition
from branchtally.jobs.build import build
from branchtally.operators.joins import asof_join, version_spans
from branchtally.operators.time_bins import (
    binned_asof_join,
    change_spans,
    build_probes_and_bins,
)
from branchtally.plans.warehouse import FACTS
from branchtally.sources.files import ParquetTableSource
from tests.comparison import assert_matches_sql
from tests.tables import (
    FIRST_LOAD,
    branch,
    claim,
    customer,
    create_df,
    holder,
    loan,
    policy,
    repayment,
    collect_sorted_rows,
    utc,
    write_tables,
)

START = utc("1969-12-31 12:00")


@pytest.fixture(scope="module")
def histories():
    """Return sorted change timestamps by key.

    Key 1 changes every minute, key 2 has a one-second burst amid years of sparse changes, and key 3 has one version.
    """
    rng = random.Random(3)
    burst = {START + rng.randrange(10**6) * MICROSECOND for _ in range(4950)}
    sparse = {START + timedelta(days=rng.uniform(-2000, 2000)) for _ in range(50)}
    return {
        1: [START + timedelta(minutes=n) for n in range(5000)],
        2: sorted(burst | sparse),
        3: [START],
    }


@pytest.fixture(scope="module")
def spans(spark, histories):
    change_log = [
        (key, ts, version)
        for key, timestamps in histories.items()
        for version, ts in enumerate(timestamps)
    ]
    ignored_changes = [(key, ts, -1) for key, ts, _ in change_log[::7]] + [
        (None, START, 0),
        (1, None, 9999),
    ]
    changes_df = create_df(
        spark,
        "key long, since timestamp, number long",
        change_log + change_log[:50] + ignored_changes,
    )
    return change_spans(changes_df, "key", "since", "number", ["number"])


@pytest.fixture(scope="module")
def events(histories):
    rng = random.Random(4)
    offsets = (
        -MICROSECOND,
        timedelta(0),
        MICROSECOND,
        timedelta(seconds=20),
        timedelta(-9000),
        timedelta(9000),
    )
    samples = [
        (key, ts)
        for key, history in histories.items()
        for ts in (history[0], history[-1], *rng.choices(history, k=150))
    ]
    lookups = [(key, ts + offset) for key, ts in samples for offset in offsets] + [
        (4, START),
        (None, START),
        (1, None),
    ]
    return [(event_id, *event) for event_id, event in enumerate(lookups)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_binned_asof_join_matches_brute_force_on_long_histories(
    spark, histories, spans, events, how
):
    matches = [
        (event_id, bisect_right(histories.get(key, []), ts) - 1 if ts else -1)
        for event_id, key, ts in events
    ]
    expected = [
        (n, None if version < 0 else version)
        for n, version in matches
        if version >= 0 or how == "left"
    ]
    joined_df = binned_asof_join(
        create_df(spark, "event long, key long, at timestamp", events),
        spans,
        "key",
        "at",
        how,
    )
    assert (
        joined_df.columns == ["event", "key", "at", "number"]
        and collect_sorted_rows(joined_df, "event", "number") == expected
    )


def test_candidates_per_event_and_bins_per_version_are_bounded(spark, spans, events):
    probes_df, bins_df = build_probes_and_bins(
        create_df(spark, "event long, key long, at timestamp", events),
        spans,
        "key",
        "at",
    )
    candidate_counts_df = (
        probes_df.join(bins_df, ["key", "_level", "_bin"])
        .groupBy("key", "event")
        .count()
    )
    max_candidates = dict(
        collect_sorted_rows(candidate_counts_df.groupBy("key").agg(F.max("count")))
    )
    assert max_candidates[1] <= 5 and max_candidates[2] <= 25
    assert bins_df.groupBy("key", "number").count().where("count > 2").isEmpty()


def test_binned_asof_join_matches_plain_asof_join_on_backdated_spans(
    spark, histories, events
):
    versions_df = create_df(
        spark, "key long, since timestamp", [(2, ts) for ts in histories[2][::50]]
    )
    spans_df = version_spans(
        versions_df, "key", ["since"], start="since", backdate=True
    )
    events_df = create_df(spark, "event long, key long, at timestamp", events)
    binned, plain = (
        collect_sorted_rows(join(events_df, spans_df, "key", "at", "left"))
        for join in (binned_asof_join, asof_join)
    )
    assert binned == plain


def test_build_uses_binned_asof_join_for_long_histories(spark, store, tmp_path):
    """Build the facts when a branch, a customer and a policy holder change in each of 300 daily snapshots."""
    load_times = [FIRST_LOAD + timedelta(days) for days in range(300)]
    event_times = {
        n: FIRST_LOAD + timedelta(days=7 * n - 10, hours=n % 2) for n in range(50)
    }
    data_dir = write_tables(
        tmp_path / "tables",
        lending_branches=[branch(1, ts, city=str(ts)) for ts in load_times]
        + [branch(2)],
        lending_customers=[customer(1, ts, email=str(ts)) for ts in load_times]
        + [customer(2)],
        insurance_policy_holders=[holder(1, ts, email=str(ts)) for ts in load_times],
        lending_loans=[
            loan(
                n,
                branch_id=n % 3,
                customer_id=n % 4,
                disbursement_date=event_times[n].date(),
            )
            for n in event_times
        ],
        lending_repayments=[
            repayment(n, loan_id=n % 12, paid_at=event_times[n]) for n in event_times
        ],
        insurance_policies=[
            policy(n, policy_holder_id=n % 2, coverage_start_date=event_times[n].date())
            for n in event_times
        ],
        insurance_claims=[
            claim(n, policy_id=n % 5, filed_at=event_times[n]) for n in event_times
        ],
    )
    assert (
        build(ParquetTableSource(spark, data_dir), store, DEFAULT_RUN_DATE).asof
        is binned_asof_join
    )
    for fact in FACTS:
        assert_matches_sql(
            store.read(fact).drop("loaded_at", "month_start_date"),
            render_definition(fact),
            data_dir,
        )


def test_join_loan_state_at_payment_resolves_each_state(folder_of):
    noon = utc("2026-05-01 12:00")
    one_pm = utc("2026-05-01 13:00")
    changes = [
        loan(1, change_id=1, is_deleted=False, committed_at=noon, branch_id=7),
        loan(
            1,
            change_id=2,
            is_deleted=False,
            committed_at=noon,
            branch_id=None,
            status="closed",
        ),
        {"loan_id": 1, "change_id": 3, "is_deleted": True, "committed_at": one_pm},
    ]
    lookups = [
        (1, noon - MICROSECOND),
        (1, noon),
        (1, one_pm),
        (1, None),
        (2, noon),
        (None, noon),
    ]
    events = [
        {"event_id": n, "loan_id": loan_id, "paid_at": ts}
        for n, (loan_id, ts) in enumerate(lookups)
    ]
    source = folder_of(
        lending_loans=[loan(1)], loan_changes=changes * 2, repayment_events=events * 2
    )
    states_df = join_loan_state_at_payment(
        *map(source.read, ["repayment_events", "loan_changes", "lending_loans"])
    )
    assert collect_sorted_rows(states_df.drop("loan_id", "paid_at", "amount")) == [
        (0, "landed", None, 1, Decimal(100), "active"),
        (1, "changed", 2, None, Decimal(100), "closed"),
        (2, "deleted", 3, None, None, None),
        *((event_id, "unknown", None, None, None, None) for event_id in (3, 4, 5)),
    ]
