"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from branchtally.clock import DEFAULT_FEED_DATE, DEFAULT_RUN_DATE
from branchtally.definitions import render_definition
from branchtally.operators import merge
from branchtally.plans.warehouse import MART, Warehouse
from branchtally.sources.files import ParquetTableSource
from branchtally.streaming import job as job_module
from branchtally.streaming.audit import RAW, AuditedLoad, FeedAudit
from branchtally.streaming.catalog import STREAM_JOBS
from branchtally.streaming.claims import LandClaims, parse_messages
from branchtally.streaming.live_mart import INSURED_BORROWERS, LiveMart
from branchtally.streaming.progress import ProgressLog
from branchtally.streaming.repayments import LandRepayments
from tests.comparison import assert_matches_sql
from tests.tables import create_df, collect_sorted_rows, write_table


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a helper that writes each selected third of a feed to a file and streams one file per micro-batch."""
    input_dir = tmp_path / "inbox"

    def stream_feed_parts(feed: str, *parts: int):
        rows = pq.read_table(Path(awkward_dir, f"{feed}.parquet")).to_pylist()
        for part in parts:
            write_table(
                input_dir / f"{feed}.parquet" / f"{part}.parquet", feed, rows[part::3]
            )
        return ParquetTableSource(spark, str(input_dir)).stream(
            feed, max_files_per_batch=1
        )

    return stream_feed_parts


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_result_after_restart_and_replay(
    awkward, awkward_dir, deliver, store, monkeypatch, name
):
    job = STREAM_JOBS[name](Warehouse(awkward, DEFAULT_RUN_DATE))
    original_commit = job._commit

    def commit_then_crash_before_checkpoint(*args):
        original_commit(*args)
        raise OSError

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="OSError"
    ):
        patched.setattr(job, "_commit", commit_then_crash_before_checkpoint)
        job.catch_up(deliver(job.feed.name, 0), store)
    monkeypatch.setattr(job_module, "BATCHES_BETWEEN_COMPACTIONS", 2)
    monkeypatch.setattr(merge, "MAX_LAYERS", 2)
    result_df = job.catch_up(deliver(job.feed.name, 1, 2), store)

    stream_id, last_batch_id = store.state().notes[name]
    assert stream_id and last_batch_id == 2
    assert_matches_sql(result_df, render_definition(f"stream_{name}"), awkward_dir)


@pytest.mark.parametrize("name", ["merge_loans", "land_claims"])
def test_micro_batches_do_not_rewrite_landed_files(awkward, deliver, store, name):
    job = STREAM_JOBS[name](Warehouse(awkward, DEFAULT_RUN_DATE))
    job.catch_up(deliver(job.feed.name, 0, 1), store)
    (base_path,) = store.state().paths(next(iter(job.tables)))
    assert not base_path.startswith(store.folder.location)


def test_live_mart_updates_incrementally_and_recovers_from_interruption(
    awkward, awkward_dir, deliver, store
):
    def interrupt_on_claims_feed(feed: str):
        if feed == LandClaims.feed.name:
            raise KeyboardInterrupt
        return deliver(feed, 2)

    with pytest.raises(KeyboardInterrupt):
        LiveMart(awkward, store, DEFAULT_FEED_DATE).catch_up(interrupt_on_claims_feed)
    initial_sql = render_definition(
        "branch_monthly_performance",
        {"run_day": f"SELECT DATE '{DEFAULT_FEED_DATE}' AS run_date"},
    )
    assert_matches_sql(store.read(MART), initial_sql, awkward_dir)
    insured_paths = store.state().paths(INSURED_BORROWERS)

    live_mart = LiveMart(awkward, store, DEFAULT_FEED_DATE)
    mart_df = live_mart.catch_up(lambda feed: deliver(feed, 0, 1, 2))
    assert_matches_sql(mart_df, render_definition("stream_feeds_to_mart"), awkward_dir)
    tables_before = store.state().tables
    live_mart.catch_up(deliver)
    assert (
        store.state().tables == tables_before
        and store.state().paths(INSURED_BORROWERS) == insured_paths
    )


def test_audit_records_rows_and_batches_exactly_once_after_crash(
    awkward, awkward_dir, deliver, store, monkeypatch
):
    audit = FeedAudit(store)
    original_commit = AuditedLoad._commit
    logged_before_crash = []

    def commit_then_crash_before_checkpoint(load, *args):
        original_commit(load, *args)
        if load.name == "repayment_events":
            logged_before_crash.extend(
                collect_sorted_rows(FeedAudit(store).log(), "feed", "batch_id")
            )
            raise OSError

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="OSError"
    ):
        patched.setattr(AuditedLoad, "_commit", commit_then_crash_before_checkpoint)
        audit.run(lambda feed: deliver(feed, 0), interval="1 second")
    assert (
        "repayment_events",
        0,
    ) in logged_before_crash and not store.spark.streams.active
    for _ in range(2):
        audit.run(lambda feed: deliver(feed, 1, 2))

    assert_matches_sql(
        audit.totals(), render_definition("stream_load_audit"), awkward_dir
    )
    assert all("audit_log" in file for file in audit.totals().inputFiles())
    feeds = ("claim_messages", "loan_changes", "repayment_events")
    expected_batches = [(feed, batch_id) for feed in feeds for batch_id in range(3)]
    assert (
        collect_sorted_rows(audit.log().where("duration_ms > 0"), "feed", "batch_id")
        == expected_batches
    )
    assert (
        collect_sorted_rows(ProgressLog(store).read(), "job", "batch_id")
        == expected_batches
    )
    uninterrupted_df = audit.batches().where(
        "batch_id > 0 AND rows_read = row_count AND trigger_ms >= duration_ms"
    )
    assert uninterrupted_df.dropna(subset="started_at").count() == 6
    for feed in feeds:
        assert collect_sorted_rows(
            audit.store_of(feed).read(RAW)
        ) == collect_sorted_rows(awkward.read(feed))


def test_audit_totals_include_empty_feeds(empty_dir, deliver, store):
    audit = FeedAudit(store)
    audit.run(deliver)
    assert_matches_sql(
        audit.totals(), render_definition("stream_load_audit"), empty_dir
    )


def test_feed_without_files_returns_empty_result(awkward, deliver, store):
    job = LandRepayments(Warehouse(awkward, DEFAULT_RUN_DATE))
    assert job.catch_up(deliver(job.feed.name), store).isEmpty()


def test_each_invalid_message_is_quarantined_once_with_its_payload(
    awkward, deliver, store
):
    job = LandClaims(Warehouse(awkward, DEFAULT_RUN_DATE))
    job.catch_up(deliver(job.feed.name, 0, 1, 2), store)
    invalid_df = parse_messages(awkward.read(job.feed.name).distinct()).dropna(
        subset="reason"
    )
    columns = ("message_id", "payload", "reason")
    assert collect_sorted_rows(
        store.read(job.QUARANTINE), *columns
    ) == collect_sorted_rows(invalid_df, *columns)


def test_parse_messages_assigns_rejection_reasons(spark):
    # Synthetic payloads; the invalid variants are intentionally malformed.
    valid_json = '{"policy_id": 1, "claim_amount": "1.00", "status": "open", "filed_at": "2026-04-11T08:00:00Z"}'
    cases = [
        (1, valid_json, None),
        (1, valid_json.replace("}", ', "note": {"a": 1, "a": 2}}'), None),
        (None, valid_json, "missing_claim_id"),
        (1, f"{valid_json}, {valid_json}", "not_an_object"),
        (1, f'{valid_json}, {{"_end": 0}}] x', "not_an_object"),
        (1, valid_json.replace("}", ', "note": NaN}'), "not_an_object"),
        (1, valid_json.replace(": 1,", ': "1",'), "bad_policy_id"),
        (1, valid_json.replace('"1.00"', "1.25"), "bad_claim_amount"),
        (1, valid_json.replace("status", "Status"), "bad_status"),
        (1, valid_json.replace("08:00:00", "23:59:60"), "bad_filed_at"),
        (1, valid_json.replace("}", ', "settled_at": false}'), "bad_settled_at"),
        (
            1,
            valid_json.replace("}", ', "settled_at": {"a": 1, "a": 2}}'),
            "bad_settled_at",
        ),
        (1, valid_json.replace("}", ', "settled_at": ""}'), "bad_settled_at"),
        (1, valid_json.replace("}", ', "settled_at": null}'), None),
    ]
    messages_df = create_df(
        spark,
        "n int, claim_id long, payload string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    assert [
        reason
        for _, reason in collect_sorted_rows(parse_messages(messages_df), "n", "reason")
    ] == [case[2] for case in cases]
