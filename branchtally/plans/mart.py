"""The branch-by-month mart and the five monthly aggregates it is built from.

Insurance has no branches, so its measures are attributed to the holder's lending branch. ``links`` provides that
mapping: resolved rows matched in both systems, each representing ``snapshot_count`` snapshots.

Transactions are pre-aggregated by month before joining, so the number of rows per loan, policy or person entering a
join is bounded by the number of months, or pairs of months, in the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, struct, zeroifnull

from branchtally.clock import Calendar
from branchtally.functions.amounts import total, sum_or_zero
from branchtally.functions.dates import month_start, utc_month
from branchtally.functions.keys import surrogate_key
from branchtally.operators.frames import union_by_name
from branchtally.operators.intervals import clip_to_calendar, explode_months
from branchtally.operators.joins import asof_join, lookup_join, version_spans
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, MASTER_ID
from branchtally.plans.rollups import is_completed

MONTH = "month_start_date"
GRAIN = ("branch_id", MONTH)

MEASURES = (
    "loan_disbursement_amount",
    "number_of_loans",
    "repayment_amount",
    "active_policy_count",
    "claim_amount",
    "cross_sell_customer_count",
)
MONEY_MEASURES = ("loan_disbursement_amount", "repayment_amount", "claim_amount")


def assemble_mart(*monthly_dfs: DataFrame) -> DataFrame:
    """Combine monthly aggregates into one row per branch and month, filling missing measure values with zero."""
    unioned_df = union_by_name(monthly_dfs)
    totals_df = unioned_df.groupBy(*GRAIN).agg(
        *(
            sum_measure(name).alias(name)
            for name in MEASURES
            if name in unioned_df.columns
        )
    )
    return totals_df.select(
        surrogate_key(*map(col, GRAIN)).alias("branch_month_sk"), "*"
    )


def sum_measure(measure: str) -> Column:
    return (
        sum_or_zero(measure)
        if measure in MONEY_MEASURES
        else zeroifnull(F.sum(measure))
    )


def monthly_disbursements(fact_disbursement: DataFrame) -> DataFrame:
    return fact_disbursement.groupBy(
        "branch_id", month_start("disbursement_date").alias(MONTH)
    ).agg(
        total("loan_disbursement_amount").alias("loan_disbursement_amount"),
        F.count("*").alias("number_of_loans"),
    )


def monthly_repayments(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate repayments of known loans by branch and month.

    ``repayment_amount`` includes only completed repayments; ``repayment_count`` includes every status.
    """
    per_loan = repayments.groupBy("loan_id", utc_month("paid_at").alias(MONTH)).agg(
        sum_or_zero("amount", is_completed()).alias("amount"),
        F.count("*").alias("payments"),
    )
    return (
        per_loan.join(loans.select("loan_id", "branch_id"), "loan_id")
        .groupBy(*GRAIN)
        .agg(
            total("amount").alias("repayment_amount"),
            F.sum("payments").alias("repayment_count"),
        )
    )


def monthly_cashflow(daily_loan_cashflow: DataFrame) -> DataFrame:
    """Compute the amounts of ``monthly_repayments`` from the stored rollup, to avoid shuffling all repayments."""
    by_branch_month = daily_loan_cashflow.groupBy(
        "branch_id", month_start("cashflow_date").alias(MONTH)
    )
    return by_branch_month.agg(
        total("repayment_amount_completed").alias("repayment_amount")
    )


def holder_branches(links: DataFrame) -> DataFrame:
    """Return every branch each holder has been linked to, with the number of snapshots containing that link."""
    return (
        links.dropna(subset="primary_branch_id")
        .groupBy(
            col(HOLDER_ID).alias("policy_holder_id"),
            col("primary_branch_id").alias("branch_id"),
        )
        .agg(F.sum("snapshot_count").alias("snapshot_count"))
        .transform(_enable_exchange_reuse, "snapshot_count")
    )


def monthly_active_policies(
    policies: DataFrame, links: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count active policies that cover at least one day of each month, by branch.

    If a holder changed branch, their policies count at each of those branches in every covered month.
    """
    spans = (
        _active_coverage(policies, calendar)
        .join(holder_branches(links), "policy_holder_id")
        .groupBy("branch_id", "first_month", "last_month")
        .agg(F.sum("policies").alias("policies"))
    )
    return (
        explode_months(spans)
        .groupBy(*GRAIN)
        .agg(F.sum("policies").alias("active_policy_count"))
    )


def monthly_claims(
    claims: DataFrame, policies: DataFrame, links: DataFrame
) -> DataFrame:
    """Sum claims by branch and filing month, counting each once per snapshot that links its holder to the branch.

    The total therefore grows with the number of snapshots, unlike ``monthly_claims_as_of_filing``.
    """
    per_holder = (
        claims.groupBy("policy_id", utc_month("filed_at").alias(MONTH))
        .agg(total("claim_amount").alias("amount"))
        .join(policies.select("policy_id", "policy_holder_id"), "policy_id")
        .groupBy("policy_holder_id", MONTH)
        .agg(total("amount").alias("amount"))
    )
    return (
        per_holder.join(holder_branches(links), "policy_holder_id")
        .groupBy(*GRAIN)
        .agg(total(col("amount") * col("snapshot_count")).alias("claim_amount"))
    )


def monthly_claims_as_of_filing(
    claims: DataFrame, policies: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Aggregate claims by filing month and the holder's branch as of the filing time.

    Claims filed before the holder's first snapshot use the branch from that snapshot.
    """
    branch = col("primary_branch_id")
    holder_window = Window.partitionBy(HOLDER_ID).orderBy("loaded_at")
    branch_changes = (
        resolved.dropna(subset=HOLDER_ID)
        .withColumn(
            "_stays", struct(branch).eqNullSafe(lag(struct(branch)).over(holder_window))
        )
        .where(~col("_stays"))
    )
    spans = version_spans(
        branch_changes,
        HOLDER_ID,
        [branch.alias("branch_id")],
        start="loaded_at",
        backdate=True,
    )
    claims_with_holder = lookup_join(
        claims,
        policies.select("policy_id", col("policy_holder_id").alias(HOLDER_ID)),
        "policy_id",
    )
    return (
        asof_join(
            claims_with_holder, spans.dropna(subset="branch_id"), HOLDER_ID, "filed_at"
        )
        .groupBy("branch_id", utc_month("filed_at").alias(MONTH))
        .agg(
            F.count("*").alias("claim_count"),
            total("claim_amount").alias("claim_amount"),
        )
    )


def monthly_cross_sell(
    loans: DataFrame, policies: DataFrame, links: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count master customers who took out a loan and had an active policy at the same branch in the same month."""
    borrower_months = (
        loans.select(
            CUSTOMER_ID, "branch_id", month_start("disbursement_date").alias(MONTH)
        )
        .distinct()
        .join(links.select(CUSTOMER_ID, MASTER_ID).distinct(), CUSTOMER_ID)
    )
    insured_spans = insured_master_spans(policies, links, calendar)
    is_covered = col(MONTH).between(col("first_month"), col("last_month"))
    return (
        lookup_join(
            borrower_months,
            insured_spans,
            [MASTER_ID, "branch_id"],
            "left_semi",
            is_covered,
        )
        .groupBy(*GRAIN)
        .agg(count_distinct(MASTER_ID).alias("cross_sell_customer_count"))
    )


def insured_master_spans(
    policies: DataFrame, links: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the month ranges in which each master customer has an active policy, for every branch linked to them."""
    branch_links = links.select(
        col(HOLDER_ID).alias("policy_holder_id"),
        MASTER_ID,
        col("primary_branch_id").alias("branch_id"),
    )
    return _active_coverage(policies, calendar).join(
        branch_links.distinct(), "policy_holder_id"
    )


def _active_coverage(policies: DataFrame, calendar: Calendar) -> DataFrame:
    """Count active policies per holder and range of covered months, clipped to the calendar."""
    active_policies = policies.where(col("policy_status") == "active")
    return (
        clip_to_calendar(
            active_policies, "coverage_start_date", "coverage_end_date", calendar
        )
        .groupBy("policy_holder_id", "first_month", "last_month")
        .agg(F.count("*").alias("policies"))
        .transform(_enable_exchange_reuse, "policies")
    )


def _enable_exchange_reuse(counts: DataFrame, count: str) -> DataFrame:
    """Add a filter so that every consumer of an aggregate reads its count column and excludes null keys.

    Their subplans are then identical after column pruning and filter inference, so Spark reuses the shuffle exchange.
    """
    return counts.where(
        " AND ".join(
            [f"{count} > 0", *(f"{column} IS NOT NULL" for column in counts.columns)]
        )
    )
