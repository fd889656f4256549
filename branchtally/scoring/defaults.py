"""Loan default risk model based on the first weeks after disbursement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from branchtally.functions.amounts import safe_ratio, sum_or_zero
from branchtally.functions.dates import utc_date
from branchtally.operators.joins import lookup_join
from branchtally.plans.rollups import is_completed
from branchtally.scoring.logistic import (
    HOLDOUT_COLUMN,
    ScoringResult,
    fit_and_score,
    log_scale,
)

OBSERVATION_WINDOW_DAYS = 60


def score_defaults(
    loans: DataFrame, applications: DataFrame, repayments: DataFrame, holdout_from: date
) -> ScoringResult:
    """Score every loan with a model trained on closed and defaulted loans disbursed before ``holdout_from``.

    Features use only data available ``OBSERVATION_WINDOW_DAYS`` days after disbursement.
    """
    in_observation_window = datediff(utc_date("paid_at"), "disbursement_date").between(
        0, OBSERVATION_WINDOW_DAYS
    )
    repayment_stats = (
        lookup_join(
            repayments,
            loans.select("loan_id", "disbursement_date"),
            "loan_id",
            where=in_observation_window,
        )
        .groupBy("loan_id")
        .agg(
            count("*").alias("attempts"),
            count_if(col("repayment_status") == "failed").alias("failures"),
            sum_or_zero("amount", is_completed()).alias("repaid"),
        )
    )
    requested_amounts = applications.select("application_id", "amount_requested")
    status = col("loan_status")
    principal = col("principal_amount")
    examples = lookup_join(
        loans.join(repayment_stats, "loan_id", "left"),
        requested_amounts,
        "application_id",
        "left",
    ).withColumns(
        {
            "defaulted": when(status == "defaulted", True).when(
                status == "closed", False
            ),
            HOLDOUT_COLUMN: col("disbursement_date") >= lit(holdout_from),
            "early_failed_share": zeroifnull(
                safe_ratio(col("failures"), col("attempts"))
            ),
        }
    )
    features = {
        "failed_share": col("early_failed_share"),
        "any_failure": col("failures") > 0,
        "no_attempt": col("attempts").isNull(),
        "repaid_share": _clipped_ratio(col("repaid"), principal),
        "principal": log_scale(principal),
        "no_application": col("amount_requested").isNull(),
        "granted_share": _clipped_ratio(principal, col("amount_requested")),
    }
    output_columns = ["loan_id", "defaulted", HOLDOUT_COLUMN, "early_failed_share"]
    return fit_and_score(
        examples, output_columns, features, "defaulted", "default_probability"
    )


def _clipped_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio clipped to [0, 1], so that a mistyped amount cannot dominate the fit."""
    return least(greatest(safe_ratio(numerator, denominator), lit(0)), lit(1))
