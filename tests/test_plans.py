"""Tests for physical plan properties that determine performance on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from branchtally.operators.joins import asof_join, lookup_join, version_spans
from branchtally.operators.matching import MatchRule, MatchWaterfall
from branchtally.operators.sequences import _with_blocks
from branchtally.plans import queries as plans
from branchtally.quality import queries as quality
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.schemas import LANDING_SPECS
from tests.tables import (
    branch,
    customer,
    loan,
    repayment,
    collect_sorted_rows,
    settings,
    write_table,
)

# Simulate tables too large to broadcast, with the AQE size thresholds scaled down for kilobytes of test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_group_fraction(df, group_key) -> float:
    sizes = [
        size
        for _, size, _ in collect_sorted_rows(
            df.groupBy(group_key).agg(count("*"), F.max(xxhash64("*")))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed events DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 90_000, 1, 16).select(
        "id", key.alias("key"), timestamp_seconds("id").alias("at")
    )


def test_lookup_join_splits_hot_key_when_lookup_is_grouped_by_join_key(skewed, spark):
    with settings(spark, LARGE_DATA_CONF):
        lookup_df = skewed.groupBy("key").count()
        assert (
            largest_group_fraction(skewed.join(lookup_df, "key"), spark_partition_id())
            > 1 / 3
        )
        assert (
            largest_group_fraction(
                lookup_join(skewed, lookup_df, "key"), spark_partition_id()
            )
            < 1 / 5
        )


def test_asof_join_splits_hot_key(skewed, spark):
    versions_df = spark.range(3000).select(
        (col("id") % 1000).alias("key"), timestamp_seconds("id").alias("since")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = asof_join(
            skewed,
            version_spans(versions_df, "key", ["since"], start="since"),
            "key",
            "at",
            "left",
        )
        assert largest_group_fraction(joined_df, spark_partition_id()) < 1 / 5


def test_unmatched_records_do_not_cause_partition_skew(skewed, spark):
    waterfall = MatchWaterfall(
        "left_id", "right_id", "load", (MatchRule("by_key", ("key",)),)
    )
    left_df, right_df = (
        skewed.selectExpr(f"id AS {side}_id", "key", "id div 90000 AS load")
        for side in ("left", "right")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = waterfall.side_by_side(
            waterfall.pairs(left_df, right_df), left_df, right_df.drop("key")
        )
        assert largest_group_fraction(joined_df, spark_partition_id()) < 1 / 5


def test_blocks_stay_balanced_with_skewed_sort_key(skewed):
    assert largest_group_fraction(_with_blocks(skewed, F.pow("id", 9)), "_block") < 0.4


def test_fact_repayment_pushes_down_filters_and_shuffles_repayments_once(
    spark, sample_dir
):
    # Only the branches table, which does not grow with business volume, is below this broadcast threshold.
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "12k",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        plan = get_executed_plan(plans.fact_repayment(spark, sample_dir))
    assert "GreaterThanOrEqual(paid_at" in plan and "LessThan(paid_at" in plan
    plan_above_scan = plan[: plan.index("lending_repayments.parquet")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan) == [
        "loan_id"
    ]


def test_mart_prunes_scans_and_uses_only_equi_joins(spark, sample_dir):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        plan = get_executed_plan(plans.branch_monthly_performance(spark, sample_dir))
    assert not re.search(
        "NestedLoop|Cartesian|Python|BroadcastExchange|SinglePartition", plan
    )
    assert (
        plan.count("lending_repayments.parquet") == 1
        and "lending_customers.parquet" not in plan
    )
    assert "repayment_id" not in plan and "policy_number" not in plan


def test_fact_repayment_splits_skewed_loan_across_partitions(spark, tmp_path):
    tables = {
        "lending_branches": [branch()],
        "lending_customers": [customer()],
        "lending_loans": map(loan, range(300)),
    }
    for name, rows in {**tables, "insurance_policy_holders": []}.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    for part in range(16):
        payments = (
            repayment(n, loan_id=n % 300 if n % 3 else 0)
            for n in range(part, 48_000, 16)
        )
        write_table(
            tmp_path / "lending_repayments.parquet" / f"{part}.parquet",
            "lending_repayments",
            payments,
        )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            largest_group_fraction(
                plans.fact_repayment(spark, str(tmp_path)), spark_partition_id()
            )
            < 1 / 5
        )


def test_mart_reuses_coverage_and_holder_branch_exchanges(spark, sample_dir):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_executed_plan(
                plans.branch_monthly_performance(spark, sample_dir)
            ).count("ReusedExchange")
            >= 2
        )


def test_source_tests_scan_each_table_once_for_rows_and_once_for_keys(
    spark, sample_dir
):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        plan = get_executed_plan(quality.source_test_suite(spark, sample_dir))
    assert [plan.count(f"/{name}.parquet") for name in LANDING_SPECS] == [2] * len(
        LANDING_SPECS
    )
    assert "Join" not in plan and plan.count("hashpartitioning(domain") == 1


def test_read_does_not_set_partition_size_or_timestamp_type(spark, sample_dir):
    session = spark.newSession()
    keys = [
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.parquet.outputTimestampType",
    ]
    for key in keys:
        session.conf.unset(key)
    ParquetTableSource(session, sample_dir).read("lending_loans")
    assert [session.conf.get(key, None) for key in keys] == [None, None]
