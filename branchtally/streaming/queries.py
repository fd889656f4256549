"""Streaming jobs exposed as named queries. Each processes all available feed data into a temporary store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from branchtally.clock import DEFAULT_FEED_DATE, DEFAULT_RUN_DATE
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.store import TableStore
from branchtally.streaming.audit import FeedAudit
from branchtally.streaming.claims import LandClaims
from branchtally.streaming.job import StreamJob
from branchtally.streaming.live_mart import LiveMart
from branchtally.streaming.loans import LoanStatusHistory, MergeLoans, ReplicationLag
from branchtally.streaming.repayments import (
    FailedPaymentRecovery,
    HourlyRepayments,
    LandRepayments,
    RepaymentFacts,
)


def stream_land_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated repayment events, each either landed or quarantined with a rejection reason."""
    return _run_stream_job(LandRepayments, spark, data_dir)


def stream_repayment_facts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return repayment events as fact rows with point-in-time branch and customer dimension keys."""
    return _run_stream_job(RepaymentFacts, spark, data_dir, run_date)


def stream_hourly_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event, failure and late-arrival counts and the completed amount per branch and hour."""
    return _run_stream_job(HourlyRepayments, spark, data_dir)


def stream_failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed payment with its first successful retry within 24 hours, if any."""
    return _run_stream_job(FailedPaymentRecovery, spark, data_dir)


def stream_merge_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's most recently loaded row from landing or the CDC feed, including soft-deleted loans."""
    return _run_stream_job(MergeLoans, spark, data_dir)


def stream_loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each loan's status, versioned in change log order."""
    return _run_stream_job(LoanStatusHistory, spark, data_dir)


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replication lag and duplicate delivery metrics for each load of the CDC feed."""
    return _run_stream_job(ReplicationLag, spark, data_dir)


def stream_land_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim as of its latest valid message, falling back to its landing row."""
    return _run_stream_job(LandClaims, spark, data_dir)


def stream_feeds_to_mart(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_FEED_DATE
) -> DataFrame:
    """Return the branch-month mart after applying all loan changes, repayment events and claim messages."""
    source = ParquetTableSource(spark, data_dir)
    return LiveMart(source, TableStore.temporary(spark), run_date).catch_up(
        source.stream
    )


def stream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three raw feeds and return audit totals: rows, failed checks, minimum amount and latest timestamp."""
    audit = FeedAudit(TableStore.temporary(spark))
    audit.run(ParquetTableSource(spark, data_dir).stream)
    return audit.totals()


def _run_stream_job(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    source = ParquetTableSource(spark, data_dir)
    return job_cls(Warehouse(source, run_date)).catch_up(
        source.stream(job_cls.feed.name), TableStore.temporary(spark)
    )
