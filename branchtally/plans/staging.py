"""Staging layer: rename landing columns to their warehouse names and add audit columns, keeping all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchtally.functions.text import normalized_name_sql
from branchtally.sources.schemas import (
    APPLICATIONS,
    CLAIMS,
    LOANS,
    POLICIES,
    REPAYMENTS,
    TableSpec,
)

STATUS_COLUMNS = {
    APPLICATIONS.name: "application_status",
    LOANS.name: "loan_status",
    REPAYMENTS.name: "repayment_status",
    POLICIES.name: "policy_status",
    CLAIMS.name: "claim_status",
}


def model_name(spec: TableSpec) -> str:
    return f"stg_{spec.name}"


def staged_column_name(spec: TableSpec, column: str) -> str:
    """Return the staging name of a landing column, which must be unambiguous across tables."""
    if column == "status":
        return STATUS_COLUMNS[spec.name]
    return "lending_customer_id" if column == "customer_id" else column


def staged_expressions(spec: TableSpec) -> list[str]:
    """Return the SQL expressions that select the staging columns from the landing table."""
    expressions = [
        f"{column} AS {staged_column_name(spec, column)}"
        for column in spec.operational().columns
    ]
    if "full_name" in spec.columns:
        normalized_name_expr = (
            f"{normalized_name_sql('full_name')} AS normalized_full_name"
        )
        expressions.insert(spec.columns.index("full_name") + 1, normalized_name_expr)
    return [
        *expressions,
        f"'staging.{spec.name}' AS record_source",
        f"'{spec.system}' AS source_system",
        "loaded_at",
    ]


def stage_table(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Stage a landing table without dropping rows or changing values."""
    return landing_df.selectExpr(*staged_expressions(spec))
