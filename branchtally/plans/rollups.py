"""Transaction rollups by loan or policy.

Rollups aggregate before joining, so a skewed key such as a pooled loan or group policy sends few rows to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, count, explode, lit, zeroifnull

from branchtally.functions.amounts import total, sum_or_zero
from branchtally.functions.dates import utc_date
from branchtally.operators.joins import lookup_join
from branchtally.plans.facts import AUDIT_COLUMNS
from branchtally.plans.identity import CUSTOMER_ID

# Claim statuses that need no further decision. Denied claims also count as settled.
SETTLED_STATUSES = ("approved", "denied", "closed")

CASHFLOW_GRAIN = ("loan_id", CUSTOMER_ID, "branch_id", "cashflow_date")


def is_completed() -> Column:
    """Return a predicate that matches completed staged repayments."""
    return col("repayment_status") == "completed"


def daily_loan_cashflow(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate repayments by loan and day, dropping those with no matching loan."""
    measures = _cashflow_measures()
    daily_totals = repayments.groupBy(
        "loan_id", utc_date("paid_at").alias("cashflow_date")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    return daily_totals.join(loans, "loan_id").select(*CASHFLOW_GRAIN, *measures)


def cashflow_in_day_ranges(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the ``daily_loan_cashflow`` rows, range-partitioned so sorting by day and loan needs no extra shuffle.

    Unlike the other rollups, this joins before aggregating, using a join that spreads a pooled loan across partitions.
    Duplicate loan rows produce duplicate daily rows but do not inflate the sums.
    """
    measures = _cashflow_measures()
    loan_lookup = loans.groupBy("loan_id", CUSTOMER_ID, "branch_id").agg(
        count("*").cast("int").alias("copies")
    )
    payments = repayments.select(
        "loan_id",
        "amount",
        "repayment_status",
        utc_date("paid_at").alias("cashflow_date"),
    )
    return (
        lookup_join(payments, loan_lookup, "loan_id")
        .repartitionByRange("cashflow_date", "loan_id")
        .groupBy(*CASHFLOW_GRAIN, "copies")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
        .select(*CASHFLOW_GRAIN, *measures)
    )


def _cashflow_measures() -> dict[str, Column]:
    return {
        "repayment_amount_completed": sum_or_zero("amount", is_completed()),
        "repayment_amount_all": total("amount"),
        "repayment_event_count": count("*"),
    }


def policy_claim_summary(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each policy with its claim count and amounts, defaulting to zero if it has no claims."""
    status = col("claim_status")
    measures = {
        "claim_count": count("*"),
        "approved_claim_amount": sum_or_zero("claim_amount", status == "approved"),
        "settled_claim_amount": sum_or_zero(
            "claim_amount", status.isin(*SETTLED_STATUSES)
        ),
    }
    claim_totals = claims.groupBy("policy_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        policies.drop(*AUDIT_COLUMNS, "loaded_at")
        .join(claim_totals, "policy_id", "left")
        .withColumns({name: zeroifnull(name) for name in measures})
    )
