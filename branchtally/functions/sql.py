"""SQL functions for the two expressions that analysts most often reuse in their own queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from branchtally.functions.text import normalized_name_sql

SQL_FUNCTIONS = {
    "normalize_name(name STRING)": normalized_name_sql("name"),
    "safe_ratio(numerator DOUBLE, denominator DOUBLE)": "try_divide(numerator, denominator)",
}


def register_functions(spark: SparkSession) -> None:
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
