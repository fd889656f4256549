"""Metrics and row-level checks collected during a write, which avoids a second scan of the data.

Spark aggregates the metrics across the write tasks and counts a retried task only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, expr

from branchtally.functions.amounts import TOTAL_TYPE
from branchtally.operators.checks import Check, evaluate_observations
from branchtally.operators.frames import literal_rows


class ObservedMetrics:
    """Collects aggregates over ``rows`` during the first action, which must consume every row."""

    def __init__(self, rows: DataFrame, aggregates: Mapping[str, Column]):
        self._observation = Observation()
        metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
        self.rows = rows.observe(
            self._observation, count("*").alias("row_count"), *metric_cols
        )

    def figures(self) -> dict[str, Any]:
        """Return the aggregates and ``row_count``. Blocks until the action completes."""
        return self._observation.get


class CheckedWrite(ObservedMetrics):
    """Runs checks on ``rows`` during the write. Filtered checks and rules that compare rows are rejected."""

    def __init__(self, rows: DataFrame, checks: Sequence[Check]):
        if unsupported := [
            f"{c.name} of {c.column}"
            for c in checks
            if c.where or not c.rule.takes_one_pass
        ]:
            raise ValueError(f"a write cannot measure {', '.join(unsupported)}")
        self.checks = checks
        super().__init__(
            rows,
            {
                f"check_{i}": expr(c.rule.measure).cast(TOTAL_TYPE)
                for i, c in enumerate(checks)
            },
        )


def build_write_report(writes: Sequence[CheckedWrite]) -> DataFrame:
    """Build the same report as ``run_checks`` from the metrics of completed writes."""
    checks, observations = [], []
    for write in writes:
        metrics = write.figures()
        for check_index, check in enumerate(write.checks):
            observed = metrics[f"check_{check_index}"]
            observations.append(
                {
                    "number": len(checks),
                    "rows_tested": metrics["row_count"],
                    "observed": observed,
                }
            )
            checks.append(check)
    schema = f"number: int, rows_tested: bigint, observed: {TOTAL_TYPE}"
    return evaluate_observations(
        literal_rows(writes[0].rows.sparkSession, observations, schema), checks
    )
