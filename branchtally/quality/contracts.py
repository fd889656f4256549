"""Validate the schema and content of tables against their declared contracts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull
from pyspark.sql.types import DataType

from branchtally.operators import checks as rules
from branchtally.operators.checks import Check, run_checks
from branchtally.operators.frames import literal_rows
from branchtally.sources.schemas import Field, TableSpec

VIOLATION_COUNT_COLUMNS = (
    "null_rows",
    "repeated_values",
    "unlisted_rows",
    "too_long_rows",
)
UNMATCHED_STATES = ("missing", "extra")


def compare_schemas(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> dict[tuple[str, str], str]:
    """Map each actual or expected ``(table, column)`` to ``ok``, ``missing``, ``extra`` or ``wrong_type``.

    All columns of a table without a spec are extra, and all columns of a spec without a table are missing.
    No rows are read.
    """
    actual_types = {
        (name, f.name): f.dataType for name, df in tables.items() for f in df.schema
    }
    expected_types = {
        (name, f.name): f.data_type for name, spec in specs.items() for f in spec.fields
    }
    return {
        column: _state(actual_types.get(column), expected_types.get(column))
        for column in expected_types | actual_types
    }


def column_name_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return one row per column with its ``schema_state``. ``passed`` is false only for missing or extra columns."""
    states = compare_schemas(tables, specs)
    return literal_rows(
        spark,
        [
            {"table_name": t, "column_name": c, "schema_state": state}
            for (t, c), state in states.items()
        ],
        "table_name: string, column_name: string, schema_state: string",
    ).withColumn("passed", ~col("schema_state").isin(*UNMATCHED_STATES))


def contract_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return one row per column with its ``schema_state``, violation count per constraint and ``passed`` flag."""
    checks = [
        check
        for (table, column), state in compare_schemas(tables, specs).items()
        if state not in UNMATCHED_STATES
        for check in _content_checks(table, specs[table].field(column))
    ]
    results_df = column_name_report(spark, tables, specs).withColumns(
        {"check_name": lit(""), "observed": lit(0)}
    )
    if checks:
        results_df = results_df.unionByName(
            run_checks(tables.__getitem__, checks), allowMissingColumns=True
        )
    violation_counts = (
        zeroifnull(F.max(when(col("check_name") == check_name, col("observed"))))
        .cast("long")
        .alias(check_name)
        for check_name in VIOLATION_COUNT_COLUMNS
    )
    return (
        results_df.groupBy("table_name", "column_name")
        .agg(F.max("schema_state").alias("schema_state"), *violation_counts)
        .withColumn(
            "passed",
            (col("schema_state") == "ok") & (greatest(*VIOLATION_COUNT_COLUMNS) == 0),
        )
    )


def _state(actual_type: DataType | None, expected_type: DataType | None) -> str:
    if actual_type is None:
        return "missing"
    if expected_type is None:
        return "extra"
    return "ok" if actual_type == expected_type else "wrong_type"


def _content_checks(table: str, field: Field) -> Iterator[Check]:
    column = field.name
    if field.required:
        yield Check(table, "null_rows", column, rules.not_null(column))
    if field.unique:
        yield Check(table, "repeated_values", column, rules.unique(column))
    if field.allowed:
        yield Check(
            table, "unlisted_rows", column, rules.listed_rows(column, field.allowed)
        )
    if field.max_length:
        yield Check(
            table, "too_long_rows", column, rules.max_length(column, field.max_length)
        )
