"""Reports over the mart, which has one row per branch and month regardless of source data volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, lit

from branchtally.functions.amounts import TOTAL_TYPE, safe_ratio, sum_or_zero
from branchtally.functions.dates import month_index, month_range, utc_month
from branchtally.operators.frames import with_row_rank, union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.plans.mart import GRAIN, MONEY_MEASURES, MONTH, holder_branches
from branchtally.serving.semantics import (
    ACTIVE_POLICY_COUNT,
    CLAIM_RATIO,
    TOTAL_CLAIMED,
    TOTAL_DISBURSED,
    LOAN_COUNT,
)
from branchtally.sources.scratch import stash


def build_leaderboard(kpi_base_df: DataFrame, month: date) -> DataFrame:
    """Rank branches by total disbursement amount in the given month."""
    month_df = kpi_base_df.where(col(MONTH) == lit(month.replace(day=1)))
    return with_row_rank(
        month_df.drop(MONTH, ACTIVE_POLICY_COUNT.name, LOAN_COUNT.name),
        [desc(TOTAL_DISBURSED.name), asc("branch_id")],
    )


def get_top_risk_branch_months(watchlist_df: DataFrame, limit: int) -> DataFrame:
    """Return the branch-months with the highest claim-to-disbursement ratio."""
    return with_row_rank(
        watchlist_df,
        [desc(CLAIM_RATIO.name), desc(TOTAL_CLAIMED.name), *map(asc, GRAIN)],
        limit,
    )


def get_latest_rows(mart_df: DataFrame, limit: int) -> DataFrame:
    return with_row_rank(mart_df, [desc(MONTH), asc("branch_id")], limit)


def compute_rolling_kpis(
    mart_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build a gap-filled monthly series per branch, with trailing three-month totals and year-on-year growth."""
    amounts_df = stash(mart_df.select(*GRAIN, *MONEY_MEASURES), "mart-amounts")
    month_spine_df = (
        amounts_df.select("branch_id")
        .distinct()
        .withColumn(MONTH, explode(month_range(lit(first_month), lit(last_month))))
    )
    series_df = (
        union_by_name([amounts_df, month_spine_df])
        .groupBy(*GRAIN)
        .agg(*(sum_or_zero(measure).alias(measure) for measure in MONEY_MEASURES))
    )
    branch_window = Window.partitionBy("branch_id").orderBy(month_index(MONTH))
    disbursed_3m, repaid_3m, claimed_3m = (
        F.sum(measure).over(branch_window.rangeBetween(-2, 0)).cast(TOTAL_TYPE)
        for measure in MONEY_MEASURES
    )
    disbursed = col(TOTAL_DISBURSED.column)
    disbursed_prior_year = F.sum(disbursed).over(branch_window.rangeBetween(-12, -12))
    return series_df.select(
        *GRAIN,
        disbursed,
        disbursed_3m.alias("disbursement_3m"),
        repaid_3m.alias("repayment_3m"),
        claimed_3m.alias("claim_3m"),
        safe_ratio(repaid_3m, disbursed_3m).alias("coverage_ratio_3m"),
        safe_ratio(claimed_3m, disbursed_3m).alias("claim_ratio_3m"),
        safe_ratio(disbursed - disbursed_prior_year, disbursed_prior_year).alias(
            "disbursement_growth"
        ),
    ).where(col(MONTH).between(lit(first_month), lit(last_month)))


def get_contributing_claims(
    branch_months_df: DataFrame,
    claims_df: DataFrame,
    policies_df: DataFrame,
    links_df: DataFrame,
) -> DataFrame:
    """Return the claims that make up the mart's claim total for a small set of ranked branch-months."""
    selected_df = stash(branch_months_df.select("row_rank", *GRAIN), "branch-months")
    month_claims_df = claims_df.withColumn(MONTH, utc_month("filed_at")).join(
        selected_df, MONTH, "left_semi"
    )
    policy_claims_df = lookup_join(
        month_claims_df,
        policies_df.select("policy_id", "policy_holder_id", "product_type"),
        "policy_id",
    )
    holder_branches_df = holder_branches(links_df).join(
        selected_df, "branch_id", "left_semi"
    )
    return (
        lookup_join(policy_claims_df, holder_branches_df, "policy_holder_id")
        .join(selected_df, list(GRAIN))
        .select(
            "row_rank",
            *GRAIN,
            "claim_id",
            "policy_id",
            "product_type",
            "claim_amount",
            col("snapshot_count").alias("times_counted"),
            (col("claim_amount") * col("snapshot_count"))
            .cast(TOTAL_TYPE)
            .alias("contributed_amount"),
        )
    )
