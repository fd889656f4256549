"""Helpers for inspecting a DataFrame's executed physical plan and its metrics."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final plan tree chosen by adaptive query execution (AQE)."""
    df.collect()
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.split("== Initial Plan ==|\n\n", formatted_plan)[0]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute the DataFrame and return the row count of each shuffle stage."""
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_final_plan(df)
        )
    ]


def track_write_shuffles(monkeypatch) -> list[float]:
    """Return a list that accumulates the shuffle row counts of every subsequent Parquet write."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def track_and_write(writer: DataFrameWriter, path: str) -> None:
        row_counts.extend(get_shuffle_row_counts(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", track_and_write)
    return row_counts


def get_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute the DataFrame and return a scan metric such as ``numFiles``. The plan must have exactly one scan."""
    df.collect()
    (scan,) = _iter_scan_nodes(df._jdf.queryExecution().executedPlan())
    return scan.metrics().apply(metric_name).value()


def _iter_scan_nodes(plan) -> Iterator:
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "AdaptiveSparkPlan":
            yield from _iter_scan_nodes(leaf.executedPlan())
        elif leaf.nodeName().endswith("QueryStage"):
            yield from _iter_scan_nodes(leaf.plan())
        elif leaf.nodeName().startswith("Scan"):
            yield leaf
