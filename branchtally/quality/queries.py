"""Data quality checks and audits exposed as named queries over a directory of landing tables.

The queries return their results whether or not any check fails. ``operators.checks.require_passed`` and the CLI
raise an error on failed checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from branchtally.clock import (
    DEFAULT_FEED_DATE,
    DEFAULT_RUN_DATE,
    LogicalDate,
    load_stamp,
)
from branchtally.plans.warehouse import TableCatalog, Warehouse
from branchtally.quality import (
    audits,
    contracts,
    differences,
    monitoring,
    records,
    suites,
)
from branchtally.quality.check_files import FEED_CHECKS, run_check_files
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.schemas import (
    EXPORT_SPECS,
    FEED_SPECS,
    LANDING_SPECS,
    POLICIES,
    POLICY_EXTRACT,
    REPAYMENTS,
)


def snapshot_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether enough branch and customer snapshots have been loaded to build their history."""
    return suites.history_gate(ParquetTableSource(spark, data_dir))


def source_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the landing tables' keys, essential columns, accepted values and referential integrity."""
    return suites.run_source_tests(ParquetTableSource(spark, data_dir))


def landing_quality_scan(
    spark: SparkSession, data_dir: str, scan_time: LogicalDate = DEFAULT_RUN_DATE
) -> DataFrame:
    """Scan the landing tables for completeness, duplicates, validity, minimum amounts and freshness."""
    return suites.scan_landing(
        ParquetTableSource(spark, data_dir), load_stamp(scan_time)
    )


def run_declared_checks(
    spark: SparkSession,
    data_dir: str,
    check_files: Sequence[str | Path] = (FEED_CHECKS,),
    scan_time: LogicalDate = DEFAULT_FEED_DATE,
) -> DataFrame:
    """Run the checks declared in ``check_files``, by default those for the raw loan and repayment feeds."""
    return run_check_files(
        TableCatalog(Warehouse.over_folder(spark, data_dir)).read,
        check_files,
        load_stamp(scan_time),
    )


def validate_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing table against its contract, and the raw policy extract against the policy contract."""
    source = ParquetTableSource(spark, data_dir)
    specs = LANDING_SPECS | {POLICY_EXTRACT.name: POLICIES}
    return contracts.contract_report(spark, source.as_found(specs), specs)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing rows whose foreign key has no matching parent row."""
    return records.find_orphans(ParquetTableSource(spark, data_dir))


def invalid_value_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid landing values: unrecognized statuses, negative amounts and malformed emails."""
    return records.find_invalid_values(ParquetTableSource(spark, data_dir))


def double_posted_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments posted more than once under different IDs, with the resulting surplus amount."""
    return records.find_duplicate_payments(
        ParquetTableSource(spark, data_dir).read(REPAYMENTS.name)
    )


def timeline_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose dates are inconsistent with each other or with the parent record's dates."""
    return records.find_date_conflicts(ParquetTableSource(spark, data_dir))


def customer_window_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer versions whose validity window overlaps the next version of the same source record."""
    return audits.find_window_conflicts(
        Warehouse.over_folder(spark, data_dir).dim_customer
    )


def fact_completeness_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the landing row counts and amounts that each fact table retains or drops, by reason."""
    return audits.audit_fact_completeness(
        Warehouse.over_folder(spark, data_dir, run_date).resolve_identities_once()
    )


def reconcile_mart_to_landing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile the mart's monthly monetary totals against the landing tables."""
    warehouse = Warehouse.over_folder(
        spark, data_dir, run_date
    ).resolve_identities_once()
    return audits.reconcile_mart_totals(warehouse)


def reconcile_landing_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, policy holders, loans and repayments that differ between landing and the source exports."""
    source = ParquetTableSource(spark, data_dir)
    return differences.diff_landing_against_sources(
        source, {spec.name: source.read(name) for name, spec in EXPORT_SPECS.items()}
    )


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every load of each landing table, flagging overdue loads and sudden drops in row count."""
    source = ParquetTableSource(spark, data_dir)
    return monitoring.monitor_loads({name: source.read(name) for name in LANDING_SPECS})


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for each column of the raw feeds."""
    source = ParquetTableSource(spark, data_dir)
    return monitoring.profile_columns({name: source.read(name) for name in FEED_SPECS})
