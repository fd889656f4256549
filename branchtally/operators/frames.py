"""Helpers for creating, unioning, counting and ranking DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, inline, lit, row_number, unix_micros
from pyspark.sql.types import StructType

from branchtally.clock import EPOCH


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_structs(records: Sequence[Mapping], schema: str) -> Column:
    """Build a literal array of structs. Intended for small inputs such as check metadata and job reports."""
    return from_json(lit(json.dumps(records, default=str)), f"array<struct<{schema}>>")


def literal_rows(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Return ``literal_structs`` as a DataFrame. Unlike ``createDataFrame``, this needs no Python on the executors."""
    return spark.range(0, 1, 1, 1).select(inline(literal_structs(records, schema)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def row_counts(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    return union_by_name(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def max_timestamp(df: DataFrame, column: str = "loaded_at") -> datetime | None:
    """Return the latest timestamp in a column. Filtering on it as a literal lets later scans skip other loads."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def with_row_rank(
    df: DataFrame, order: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Sort the rows and prepend a 1-based ``row_rank`` column.

    The unpartitioned window runs in a single task, so pass a ``limit`` unless the input is known to be small.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.select(row_number().over(Window.orderBy(*order)).alias("row_rank"), "*")
