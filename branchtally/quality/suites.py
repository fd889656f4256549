"""Check suites for the landing tables and marts, and the quality gate for snapshot history."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from branchtally.functions.text import EMAIL_PATTERN
from branchtally.operators import checks as rules
from branchtally.operators.checks import Check, run_checks
from branchtally.operators.frames import union_by_name
from branchtally.operators.history import VALID_FROM
from branchtally.plans.dimensions import BRANCH_HISTORY, CUSTOMER_HISTORY
from branchtally.plans.mart import GRAIN
from branchtally.plans.warehouse import MART
from branchtally.sources import schemas
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import LANDING_SPECS, TableSpec

MAX_LOAD_AGE = timedelta(days=2)

# Building history requires at least MIN_SNAPSHOTS loads and at least one ID with MIN_ROWS_PER_ID or more rows.
MIN_SNAPSHOTS = 3
MIN_ROWS_PER_ID = 2

# Columns that downstream models require to be non-null, in addition to each table's ID.
ESSENTIAL_COLUMNS = {
    schemas.BRANCHES.name: ("branch_name", "city"),
    schemas.CUSTOMERS.name: ("phone_number", "full_name", "primary_branch_id"),
    schemas.HOLDERS.name: ("phone_number", "full_name"),
    schemas.APPLICATIONS.name: ("customer_id", "status"),
    schemas.LOANS.name: ("customer_id", "branch_id", "status"),
    schemas.REPAYMENTS.name: ("loan_id",),
    schemas.POLICIES.name: ("policy_holder_id", "policy_number"),
    schemas.CLAIMS.name: ("policy_id",),
}

# Unique keys per mart table. Each column is unique on its own, not part of a composite key.
MART_KEYS = {
    "dim_date": ("date_key", "date_day"),
    "dim_branch": ("branch_key",),
    "dim_customer": ("customer_key",),
    "fact_disbursement": ("loan_id",),
    "fact_repayment": ("repayment_id",),
    "fact_policy": ("policy_id",),
    "fact_claim": ("claim_id",),
    MART: ("branch_month_sk",),
}

# Foreign keys as (fact table, column, referenced dimension).
MART_REFERENCES = (
    ("fact_disbursement", "customer_key", "dim_customer"),
    ("fact_disbursement", "branch_key", "dim_branch"),
    ("fact_disbursement", "disbursement_date_key", "dim_date"),
    ("fact_repayment", "customer_key", "dim_customer"),
)

HISTORY_SPECS = {"dim_branch": BRANCH_HISTORY, "dim_customer": CUSTOMER_HISTORY}


def run_source_tests(landing: TableSource) -> DataFrame:
    """Test the landing tables' keys, essential columns, accepted values and foreign keys. Returns one row per test."""
    checks = [check for spec in LANDING_SPECS.values() for check in _source_tests(spec)]
    return _to_test_report(run_checks(landing.read, checks)).drop("rows_tested")


def run_mart_tests(models: TableSource) -> DataFrame:
    """Test the marts' keys, foreign keys and validity windows. Returns one row per test; a valid build passes all."""
    return _to_test_report(
        run_checks(models.read, list(_mart_tests()))
    ).withColumnRenamed("table_name", "model")


def scan_landing(landing: TableSource, scan_time: datetime) -> DataFrame:
    """Scan the landing tables for completeness, duplicates, validity, minimum amounts and freshness at ``scan_time``."""
    checks = [
        check
        for spec in LANDING_SPECS.values()
        for check in scan_checks(spec, scan_time)
    ]
    return run_checks(landing.read, checks).drop("rows_tested")


def load_constraints(specs: Iterable[TableSpec]) -> list[Check]:
    """Return the checks a single load must pass to be accepted: non-null required columns and unique IDs."""
    checks = []
    for spec in specs:
        checks += [
            Check(spec.name, "required", f.name, rules.not_null(f.name))
            for f in spec.fields
            if f.required
        ]
        checks.append(
            Check(spec.name, "key", spec.id_column, rules.unique(spec.id_column))
        )
    return checks


def history_gate(landing: TableSource) -> DataFrame:
    """Check whether enough branch and customer snapshots have been loaded to build their history."""

    def compute_snapshot_stats(spec: TableSpec) -> DataFrame:
        df = landing.read(spec.name)
        batch_count_df = df.agg(count_distinct("loaded_at").alias("batch_count"))
        max_rows_df = (
            df.groupBy(spec.id_column)
            .count()
            .agg(F.max("count").alias("max_rows_per_id"))
        )
        return union_by_name([batch_count_df, max_rows_df]).withColumn(
            "table_name", lit(spec.name)
        )

    has_enough_history = (col("batch_count") >= MIN_SNAPSHOTS) & (
        col("max_rows_per_id") >= MIN_ROWS_PER_ID
    )
    return (
        union_by_name(
            [
                compute_snapshot_stats(schemas.BRANCHES),
                compute_snapshot_stats(schemas.CUSTOMERS),
            ]
        )
        .groupBy("table_name")
        .agg(
            *(
                zeroifnull(F.max(metric)).alias(metric)
                for metric in ("batch_count", "max_rows_per_id")
            )
        )
        .withColumn("passed", has_enough_history)
        .selectExpr(
            "inline(collect_list(struct(*)))", "bool_and(passed) AS gate_passed"
        )
    )


def _to_test_report(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "observed", col("observed").cast("long")
    ).withColumnsRenamed({"check_name": "test_name", "observed": "failures"})


def _source_tests(spec: TableSpec) -> Iterator[Check]:
    for column in (spec.id_column, *ESSENTIAL_COLUMNS[spec.name]):
        yield Check(spec.name, "not_null", column, rules.not_null(column))
    if spec.snapshot:
        yield Check(
            spec.name,
            "unique_combination",
            spec.id_column,
            rules.unique_combination(*spec.key),
        )
    for field in spec.fields:
        column = field.name
        if field.unique:
            yield Check(spec.name, "unique", column, rules.unique(column))
        if field.allowed:
            yield Check(
                spec.name,
                "accepted_values",
                column,
                rules.accepted_values(column, field.allowed),
            )
        if field.references:
            foreign_key_rule = rules.references(
                column, field.references, LANDING_SPECS[field.references].id_column
            )
            yield Check(spec.name, "relationships", column, foreign_key_rule)


def _mart_tests() -> Iterator[Check]:
    for model, columns in MART_KEYS.items():
        for column in columns:
            yield Check(model, "unique", column, rules.unique(column))
            yield Check(model, "not_null", column, rules.not_null(column))
    for column in GRAIN:
        yield Check(MART, "not_null", column, rules.not_null(column))
    for fact, column, dimension in MART_REFERENCES:
        yield Check(fact, "not_null", column, rules.not_null(column))
        yield Check(
            fact,
            "relationships",
            column,
            rules.references(column, dimension, MART_KEYS[dimension][0]),
        )
    for model, history_spec in HISTORY_SPECS.items():
        for column in (history_spec.key, VALID_FROM, "is_current", "version_number"):
            yield Check(model, "not_null", column, rules.not_null(column))
        yield Check(
            model,
            "accepted_values",
            "is_current",
            rules.accepted_values("is_current", ("true", "false")),
        )
        yield Check(
            model,
            "unique_combination",
            history_spec.key,
            rules.unique_combination(history_spec.key, VALID_FROM),
        )
        yield Check(
            model, "no_overlap", history_spec.key, rules.no_overlap(history_spec.key)
        )


def scan_checks(spec: TableSpec, scan_time: datetime) -> Iterator[Check]:
    yield Check(
        spec.name,
        "freshness",
        "loaded_at",
        rules.fresh("loaded_at", scan_time, MAX_LOAD_AGE),
    )
    if spec.snapshot:
        yield Check(
            spec.name, "duplicate", spec.id_column, rules.unique_combination(*spec.key)
        )
    if spec.money_column:
        yield Check(
            spec.name, "minimum", spec.money_column, rules.minimum(spec.money_column, 0)
        )
    if "email" in spec.columns:
        yield Check(
            spec.name, "invalid", "email", rules.matches_pattern("email", EMAIL_PATTERN)
        )
    for field in spec.fields:
        column = field.name
        if field.required:
            yield Check(spec.name, "missing", column, rules.not_null(column))
        if field.unique:
            yield Check(spec.name, "duplicate", column, rules.unique(column))
        if field.allowed:
            yield Check(
                spec.name, "invalid", column, rules.listed_rows(column, field.allowed)
            )
