"""Insurance portfolio analytics: loss ratios and continuous coverage periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    last_day,
    least,
    lit,
    zeroifnull,
)

from branchtally.clock import Calendar
from branchtally.functions.amounts import TOTAL_TYPE, safe_ratio, total, sum_or_zero
from branchtally.functions.dates import instant_in_calendar, utc_month
from branchtally.operators.frames import union_by_name
from branchtally.operators.intervals import (
    clip_to_calendar,
    explode_months,
    merge_intervals,
)
from branchtally.plans.mart import MONTH

START = "coverage_start_date"
END = "coverage_end_date"


def compute_loss_ratios(
    policies: DataFrame, claims: DataFrame, reporting_period: Calendar
) -> DataFrame:
    """Compute the ratio of filed claims to earned premium per product and month within ``reporting_period``.

    Premium is earned pro rata over the coverage period. Policies with the same product and dates share an earning
    schedule, so they are pre-aggregated before being exploded into months.
    """
    policy_totals = policies.groupBy("product_type", START, END).agg(
        count("*").alias("policies"), total("premium_amount").alias("premium")
    )
    overlap_days = (
        datediff(least("last_day", last_day(MONTH)), greatest("first_day", MONTH)) + 1
    )
    earned_premiums = explode_months(
        clip_to_calendar(policy_totals, START, END, reporting_period)
    ).select(
        "product_type",
        MONTH,
        (col("policies") * overlap_days).alias("covered_days"),
        (
            (col("premium") * overlap_days).cast("double") / (datediff(END, START) + 1)
        ).alias("earned_premium"),
    )
    monthly_claims = (
        claims.where(instant_in_calendar(col("filed_at"), reporting_period))
        .groupBy("policy_id", utc_month("filed_at").alias(MONTH))
        .agg(
            count("*").alias("claim_count"), total("claim_amount").alias("claim_amount")
        )
        .join(policies.select("policy_id", "product_type"), "policy_id")
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("covered_days", "earned_premium", "claim_count")
    )
    return (
        union_by_name([earned_premiums, monthly_claims])
        .groupBy("product_type", MONTH)
        .agg(*sum_exprs, sum_or_zero("claim_amount").alias("claim_amount"))
        .withColumn(
            "loss_ratio", safe_ratio(col("claim_amount"), col("earned_premium"))
        )
    )


def compute_coverage_spells(policies: DataFrame) -> DataFrame:
    """Merge each holder's active policies into continuous coverage periods and report the gaps between them."""
    active_policies = policies.where(col("policy_status") == "active").withColumn(
        "policy_count", lit(1)
    )
    spells = merge_intervals(
        active_policies,
        "policy_holder_id",
        START,
        END,
        ["policy_count", "premium_amount"],
    )
    return spells.withColumn("premium_amount", col("premium_amount").cast(TOTAL_TYPE))
