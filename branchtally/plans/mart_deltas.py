"""Incremental maintenance of the branch-by-month mart from deltas of staged loans, repayments and claims.

The mart deltas have one row per branch and month, with the increments to its measures and to ``support``: a
reference count of the records contributing to that mart row. The row exists only while its support is positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from branchtally.clock import Calendar
from branchtally.functions.amounts import sum_or_zero
from branchtally.functions.dates import month_start, utc_month
from branchtally.operators.deltas import WEIGHT, consolidate_delta
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.plans import facts, mart
from branchtally.plans.identity import CUSTOMER_ID, MASTER_ID
from branchtally.plans.mart import GRAIN, MONTH
from branchtally.plans.rollups import is_completed

SUPPORT_COUNT = "support"
MASTER_HASH = "master_hash"


def policy_branches(policies: DataFrame, links: DataFrame) -> DataFrame:
    """Map each policy to the branches its claims are attributed to, with ``snapshot_count`` as the multiplier."""
    policies_with_branch = lookup_join(
        policies, mart.holder_branches(links), "policy_holder_id"
    )
    return policies_with_branch.select("policy_id", "branch_id", "snapshot_count")


def insured_borrowers(
    policies: DataFrame, links: DataFrame, calendar: Calendar
) -> DataFrame:
    """Map each lending customer to the master ids, branches and month ranges for which a loan is a cross-sell."""
    spans = mart.insured_master_spans(policies, links, calendar).select(
        MASTER_ID, "branch_id", "first_month", "last_month"
    )
    return lookup_join(
        spans.distinct(), links.select(CUSTOMER_ID, MASTER_ID).distinct(), MASTER_ID
    )


def loan_month_deltas(repayments_delta: DataFrame) -> DataFrame:
    """Aggregate a repayments delta by loan and month into the completed ``amount`` and ``payments`` of any status."""
    return repayments_delta.groupBy("loan_id", utc_month("paid_at").alias(MONTH)).agg(
        sum_or_zero(_weighted("amount"), is_completed()).alias("amount"),
        F.sum(WEIGHT).alias("payments"),
    )


def cross_sell_references(
    loans_delta: DataFrame, insured_spans: DataFrame
) -> DataFrame:
    """Compute the change in the cross-sell reference count, ``loans``, per master customer, branch and month."""
    borrower_months = consolidate_delta(
        loans_delta.withColumn(MONTH, month_start("disbursement_date")),
        CUSTOMER_ID,
        *GRAIN,
    )
    is_covered = col(MONTH).between(col("first_month"), col("last_month"))
    return (
        lookup_join(
            borrower_months, insured_spans, [CUSTOMER_ID, "branch_id"], where=is_covered
        )
        .select(*borrower_months.columns, MASTER_ID)
        .distinct()
        .groupBy(xxhash64(MASTER_ID).alias(MASTER_HASH), MASTER_ID, *GRAIN)
        .agg(F.sum(WEIGHT).alias("loans"))
    )


def disbursement_deltas(
    loans_delta: DataFrame,
    dim_branch: DataFrame,
    customer_versions: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    keyed_df = facts.add_loan_dimension_keys(
        loans_delta, dim_branch, customer_versions, calendar
    )
    return keyed_df.groupBy(
        "branch_id", month_start("disbursement_date").alias(MONTH)
    ).agg(
        sum_or_zero(_weighted("principal_amount")).alias("loan_disbursement_amount"),
        F.sum(WEIGHT).alias("number_of_loans"),
        F.sum(WEIGHT).alias(SUPPORT_COUNT),
    )


def repayment_deltas(loan_months: DataFrame, loans_delta: DataFrame) -> DataFrame:
    """Attribute the output of ``loan_month_deltas`` to the branches in a loans delta."""
    attributed_df = lookup_join(
        loan_months, loans_delta.select("loan_id", "branch_id", WEIGHT), "loan_id"
    )
    return attributed_df.groupBy(*GRAIN).agg(
        sum_or_zero(_weighted("amount")).alias("repayment_amount"),
        F.sum(_weighted("payments")).alias(SUPPORT_COUNT),
    )


def claim_deltas(claims_delta: DataFrame, policy_branches_df: DataFrame) -> DataFrame:
    """Attribute a claims delta to branches using the output of ``policy_branches``."""
    per_policy = claims_delta.groupBy(
        "policy_id", utc_month("filed_at").alias(MONTH)
    ).agg(
        sum_or_zero(_weighted("claim_amount")).alias("amount"),
        F.sum(WEIGHT).alias("claims"),
    )
    snapshot_weighted_sum = sum_or_zero(col("amount") * col("snapshot_count"))
    attributed_df = lookup_join(per_policy, policy_branches_df, "policy_id")
    return attributed_df.groupBy(*GRAIN).agg(
        snapshot_weighted_sum.alias("claim_amount"),
        F.sum("claims").alias(SUPPORT_COUNT),
    )


def cross_sell_deltas(masters_delta: DataFrame) -> DataFrame:
    """Compute cross-sell count changes from a delta of the distinct master customers per branch and month."""
    return masters_delta.groupBy(*GRAIN).agg(
        F.sum(WEIGHT).alias("cross_sell_customer_count"),
        F.sum(WEIGHT).alias(SUPPORT_COUNT),
    )


def sum_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum deltas by branch and month, keeping rows with positive support. Together they must cover all measures."""
    sums = (
        mart.sum_measure(name).alias(name) for name in (*mart.MEASURES, SUPPORT_COUNT)
    )
    return (
        union_by_name(deltas).groupBy(*GRAIN).agg(*sums).where(col(SUPPORT_COUNT) > 0)
    )


def _weighted(column: str) -> Column:
    return col(column) * col(WEIGHT)
