"""Fact tables, with each row keyed to the dimension versions in effect at its event time.

``customer_versions`` is the customer dimension, or any DataFrame with its surrogate key, source ids and
``valid_from_ts``. Date-only events are treated as occurring at 00:00 UTC, so they do not match that day's snapshot.
``asof`` selects the as-of join implementation and does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from branchtally.clock import Calendar
from branchtally.functions.dates import (
    date_key,
    in_calendar,
    instant_in_calendar,
    utc_date,
    utc_midnight,
)
from branchtally.operators.history import VALID_FROM
from branchtally.operators.joins import AsOfJoin, asof_join, lookup_join, version_spans
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID

AUDIT_COLUMNS = ("record_source", "source_system")


def build_disbursements(
    loans: DataFrame,
    dim_branch: DataFrame,
    customer_versions: DataFrame,
    calendar: Calendar,
    backdate: bool = False,
    asof: AsOfJoin = asof_join,
) -> DataFrame:
    """Return one row per loan in the calendar range that matches both a branch and a customer version.

    Loans that predate the first snapshot match neither. With ``backdate`` they are assigned to the earliest
    versions and flagged with ``is_backdated``.
    """
    disbursement_date = col("disbursement_date")
    keyed_df = add_loan_dimension_keys(
        loans, dim_branch, customer_versions, calendar, backdate, asof
    )
    is_backdated = expr("disbursed_at < greatest(branch_key_since, customer_key_since)")
    return keyed_df.select(
        "loan_id",
        date_key(disbursement_date).alias("disbursement_date_key"),
        "branch_key",
        "customer_key",
        "branch_id",
        "disbursement_date",
        col("principal_amount").alias("loan_disbursement_amount"),
        "loan_status",
        *AUDIT_COLUMNS,
        *([is_backdated.alias("is_backdated")] if backdate else []),
    )


def add_loan_dimension_keys(
    loans: DataFrame,
    dim_branch: DataFrame,
    customer_versions: DataFrame,
    calendar: Calendar,
    backdate: bool = False,
    asof: AsOfJoin = asof_join,
) -> DataFrame:
    """Filter to the loans of ``build_disbursements`` and add both surrogate keys and their valid-from timestamps."""
    disbursement_date = col("disbursement_date")
    keyed_df = loans.where(in_calendar(disbursement_date, calendar)).withColumn(
        "disbursed_at", utc_midnight(disbursement_date)
    )
    for versions, natural_key, surrogate_key in (
        (dim_branch, "branch_id", "branch_key"),
        (customer_versions, CUSTOMER_ID, "customer_key"),
    ):
        value_cols = [surrogate_key, col(VALID_FROM).alias(f"{surrogate_key}_since")]
        spans = version_spans(versions, natural_key, value_cols, backdate=backdate)
        keyed_df = asof(keyed_df, spans, natural_key, "disbursed_at")
    return keyed_df


def loan_spans(loans: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Return each loan's branch and the validity spans of its customer's versions.

    Joining versions to loans first means the much larger payments table is shuffled only once.
    """
    spans = version_spans(customer_versions, CUSTOMER_ID, ["customer_key"])
    return lookup_join(
        loans.select("loan_id", "branch_id", CUSTOMER_ID), spans, CUSTOMER_ID
    ).drop(CUSTOMER_ID)


def branch_spans(dim_branch: DataFrame) -> DataFrame:
    return version_spans(dim_branch, "branch_id", ["branch_key"])


def add_payment_dimension_keys(
    payments: DataFrame,
    loan_spans_df: DataFrame,
    branch_spans_df: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Add the branch id and the three dimension keys to payments, using ``loan_spans`` and ``branch_spans``.

    Drops payments that fall outside the calendar range, reference an unknown loan or have no version in effect.
    """
    paid_at = col("paid_at")
    keyed_df = asof_join(
        payments.where(instant_in_calendar(paid_at, calendar)),
        loan_spans_df,
        "loan_id",
        "paid_at",
    )
    keyed_df = asof_join(keyed_df, branch_spans_df, "branch_id", "paid_at")
    return keyed_df.withColumn("payment_date_key", date_key(utc_date(paid_at)))


def repayments(
    payments: DataFrame,
    loans: DataFrame,
    dim_branch: DataFrame,
    customer_versions: DataFrame,
    calendar: Calendar,
    asof: AsOfJoin = asof_join,
) -> DataFrame:
    """Return one row per repayment that ``add_payment_dimension_keys`` can match, regardless of status."""
    if asof is asof_join:
        keyed_df = add_payment_dimension_keys(
            payments,
            loan_spans(loans, customer_versions),
            branch_spans(dim_branch),
            calendar,
        )
    else:
        # Join payments to loans first to avoid duplicating a long customer history for each loan.
        in_range_df = payments.where(instant_in_calendar(col("paid_at"), calendar))
        keyed_df = lookup_join(
            in_range_df, loans.select("loan_id", "branch_id", CUSTOMER_ID), "loan_id"
        )
        keyed_df = asof(
            keyed_df,
            version_spans(customer_versions, CUSTOMER_ID, ["customer_key"]),
            CUSTOMER_ID,
            "paid_at",
        )
        keyed_df = asof(keyed_df, branch_spans(dim_branch), "branch_id", "paid_at")
    return keyed_df.select(
        "repayment_id",
        date_key(utc_date("paid_at")).alias("payment_date_key"),
        "branch_key",
        "customer_key",
        "loan_id",
        "branch_id",
        "paid_at",
        col("amount").alias("repayment_amount"),
        "repayment_status",
        *AUDIT_COLUMNS,
    )


def policies(
    staged_policies: DataFrame,
    customer_versions: DataFrame,
    calendar: Calendar,
    asof: AsOfJoin = asof_join,
) -> DataFrame:
    """Return one row per policy with both coverage dates in the calendar range. The customer key may be null."""
    start = col("coverage_start_date")
    end = col("coverage_end_date")
    in_range_df = staged_policies.where(
        in_calendar(start, calendar) & in_calendar(end, calendar)
    )
    in_range_df = in_range_df.withColumn("covered_from", utc_midnight(start))
    keyed_df = asof(
        in_range_df,
        _holder_spans(customer_versions),
        "policy_holder_id",
        "covered_from",
        "left",
    )
    return keyed_df.select(
        "policy_id",
        date_key(start).alias("coverage_start_date_key"),
        date_key(end).alias("coverage_end_date_key"),
        "customer_key",
        "policy_holder_id",
        "policy_number",
        "product_type",
        "premium_amount",
        start,
        end,
        "policy_status",
        *AUDIT_COLUMNS,
    )


def claims(
    staged_claims: DataFrame,
    staged_policies: DataFrame,
    customer_versions: DataFrame,
    calendar: Calendar,
    asof: AsOfJoin = asof_join,
) -> DataFrame:
    """Return one row per claim filed in the calendar range against a known policy. The customer key may be null."""
    filed_at = col("filed_at")
    claims_with_holder = lookup_join(
        staged_claims.where(instant_in_calendar(filed_at, calendar)),
        staged_policies.select("policy_id", "policy_holder_id"),
        "policy_id",
    )
    return asof(
        claims_with_holder,
        _holder_spans(customer_versions),
        "policy_holder_id",
        "filed_at",
        "left",
    ).select(
        "claim_id",
        date_key(utc_date(filed_at)).alias("filed_date_key"),
        "policy_id",
        "customer_key",
        "claim_amount",
        "claim_status",
        filed_at,
        "settled_at",
        *AUDIT_COLUMNS,
    )


def _holder_spans(customer_versions: DataFrame) -> DataFrame:
    spans = version_spans(customer_versions, HOLDER_ID, ["customer_key"])
    return spans.withColumnRenamed(HOLDER_ID, "policy_holder_id")
