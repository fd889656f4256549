"""Tests for row counts and row-level checks collected as observed metrics during a write."""

import pytest
from pyspark.sql.functions import lit
from branchtally.operators import checks as rules
from branchtally.operators.checks import Check
from branchtally.operators.observed import CheckedWrite, build_write_report
from branchtally.quality.suites import scan_landing
from branchtally.sources.schemas import LANDING_SPECS
from tests.tables import create_df, loan, collect_sorted_rows


def test_write_collects_check_metrics(spark, store):
    df = create_df(
        spark,
        "status string, amount int",
        [("open", 5), (None, -2), ("Open", None), ("Open", 1)],
    )
    checks = [
        Check("t", "missing", "status", rules.not_null("status")),
        Check("t", "invalid", "status", rules.listed_rows("status", ["open"])),
        Check("t", "minimum", "amount", rules.minimum("amount", -2)),
    ]
    full_write = CheckedWrite(df.repartition(3), checks)
    empty_write = CheckedWrite(df.where(lit(False)), checks[2:])
    with store.transaction() as transaction:
        transaction.replace("t", full_write.rows)
        transaction.append("t", empty_write.rows)
    report_df = build_write_report([full_write, empty_write])
    assert collect_sorted_rows(
        report_df, "check_name", "rows_tested", "observed", "passed"
    ) == [
        ("invalid", 4, 2, False),
        ("minimum", 0, None, False),
        ("minimum", 4, -2, True),
        ("missing", 4, 1, False),
    ]
    assert report_df.inputFiles() == []


@pytest.mark.parametrize(
    "rule",
    [rules.unique("id"), rules.accepted_values("id", ["1"]), rules.no_overlap("id")],
)
def test_rejects_rules_that_require_a_shuffle(spark, rule):
    with pytest.raises(ValueError, match="cannot measure"):
        CheckedWrite(spark.range(1), [Check("t", "rule", "id", rule)])
