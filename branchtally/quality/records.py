"""Row-level reports of landing records that fail quality checks, so they can be fixed in the source system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from branchtally.functions.amounts import TOTAL_TYPE
from branchtally.functions.dates import utc_date
from branchtally.functions.text import EMAIL_PATTERN, is_full_match
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.sources import schemas
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import LANDING_SPECS, Field, TableSpec


def find_orphans(landing: TableSource) -> DataFrame:
    """Return one row per landing row and foreign key that has no matching parent row in any load."""

    def find_field_orphans(spec: TableSpec, field: Field) -> DataFrame:
        parent_spec = LANDING_SPECS[field.references]
        child_df = landing.read(spec.name).select(
            lit(spec.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            col(spec.id_column).alias("record_id"),
            "loaded_at",
            col(field.name).alias("missing_id"),
        )
        parent_ids = landing.read(parent_spec.name).select(
            col(parent_spec.id_column).alias("missing_id")
        )
        return lookup_join(
            child_df.dropna(subset="missing_id"), parent_ids, "missing_id", "left_anti"
        )

    return union_by_name(
        find_field_orphans(spec, field)
        for spec in LANDING_SPECS.values()
        for field in spec.fields
        if field.references
    )


def find_invalid_values(landing: TableSource) -> DataFrame:
    """Return one row per invalid landing value: an unrecognized status, a negative amount or a malformed email."""
    violation_dfs = []
    for spec in LANDING_SPECS.values():
        rule_results = [
            struct(
                lit(field.name).alias("column_name"),
                violated_rule.alias("rule_name"),
                when(violated_rule.isNotNull(), col(field.name).cast("string")).alias(
                    "bad_value"
                ),
            )
            for field in spec.fields
            if (violated_rule := _violated_rule(field)) is not None
        ]
        if rule_results:
            invalid_df = landing.read(spec.name).where(
                coalesce(*(result["rule_name"] for result in rule_results)).isNotNull()
            )
            record_columns = (
                lit(spec.name).alias("table_name"),
                col(spec.id_column).alias("record_id"),
                "loaded_at",
            )
            violation_dfs.append(
                invalid_df.select(*record_columns, inline(array(*rule_results)))
            )
    return (
        union_by_name(violation_dfs)
        .dropna(subset="rule_name")
        .select(
            "table_name",
            "column_name",
            "record_id",
            "loaded_at",
            "rule_name",
            "bad_value",
        )
    )


def _violated_rule(field: Field) -> Column | None:
    """Return an expression naming the rule that the field's value violates, or ``None`` if the field has no rule."""
    if field.allowed:
        return when(~col(field.name).isin(*field.allowed), "unlisted_status")
    if field.data_type == schemas.MONEY_TYPE:
        return when(col(field.name) < 0, "negative_amount")
    if field.name == "email":
        return when(~is_full_match(col(field.name), EMAIL_PATTERN), "bad_email")
    return None


def find_duplicate_payments(repayments: DataFrame) -> DataFrame:
    """Find payments with the same loan, timestamp, amount and status that were posted under multiple IDs."""
    return (
        repayments.groupBy("loan_id", "paid_at", "amount", "status")
        .agg(
            count("*").alias("row_count"),
            F.min("repayment_id").alias("first_repayment_id"),
            F.max("repayment_id").alias("last_repayment_id"),
        )
        .where(col("row_count") > 1)
        .withColumn(
            "surplus_amount", (col("amount") * (col("row_count") - 1)).cast(TOTAL_TYPE)
        )
    )


def find_date_conflicts(landing: TableSource) -> DataFrame:
    """Return one row per record and violated date ordering rule, with the difference in days."""
    applications, loans, repayments, policies, claims = (
        landing.read(spec.name)
        for spec in (
            schemas.APPLICATIONS,
            schemas.LOANS,
            schemas.REPAYMENTS,
            schemas.POLICIES,
            schemas.CLAIMS,
        )
    )
    disbursement_date = col("disbursement_date")
    filed_date = utc_date("filed_at")
    coverage_start = col("coverage_start_date")
    coverage_end = col("coverage_end_date")
    return union_by_name(
        [
            _find_out_of_order_dates(
                lookup_join(
                    loans,
                    applications.select("application_id", "applied_at"),
                    "application_id",
                ),
                "loan_id",
                {
                    "loan_before_application": (
                        utc_date("applied_at"),
                        disbursement_date,
                    )
                },
            ),
            _find_out_of_order_dates(
                lookup_join(
                    repayments, loans.select("loan_id", disbursement_date), "loan_id"
                ),
                "repayment_id",
                {"repayment_before_loan": (disbursement_date, utc_date("paid_at"))},
            ),
            _find_out_of_order_dates(
                policies,
                "policy_id",
                {"reversed_coverage": (coverage_start, coverage_end)},
            ),
            _find_out_of_order_dates(
                lookup_join(
                    claims,
                    policies.select("policy_id", coverage_start, coverage_end),
                    "policy_id",
                    "left",
                ),
                "claim_id",
                {
                    "claim_before_coverage": (coverage_start, filed_date),
                    "claim_after_coverage": (filed_date, coverage_end),
                    "settled_before_filed": (filed_date, utc_date("settled_at")),
                },
            ),
        ]
    )


def _find_out_of_order_dates(
    df: DataFrame, id_column: str, date_rules: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Find violations of ``date_rules``, which maps each rule name to two dates that must satisfy earlier <= later."""
    day_diffs = [
        datediff(earlier, later).alias(rule)
        for rule, (earlier, later) in date_rules.items()
    ]
    return (
        df.unpivot(id_column, day_diffs, "rule_name", "days_off")
        .where(col("days_off") > 0)
        .select("rule_name", col(id_column).alias("record_id"), "days_off")
    )
