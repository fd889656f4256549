"""Point-in-time loan state for each payment, reconstructed from the change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from branchtally.operators.joins import lookup_join
from branchtally.operators.time_bins import binned_asof_join, change_spans


def join_loan_state_at_payment(
    events: DataFrame, changes: DataFrame, landed_loans: DataFrame
) -> DataFrame:
    """Return one row per repayment event, with the loan's branch, principal and status as of the payment time.

    Each event matches the latest change committed at or before its payment time, with ties broken by log order.
    ``loan_state`` is ``changed`` or ``deleted`` when a change matches. Otherwise it is ``landed`` if the loan is in
    the landing table, whose values are then used. It is ``unknown`` for any other loan, or if ``paid_at`` is null.
    """
    loan_attrs = struct(
        "branch_id", "principal_amount", col("status").alias("loan_status")
    )
    change_log = changes.withColumn("changed", loan_attrs)
    spans = change_spans(
        change_log,
        "loan_id",
        "committed_at",
        "change_id",
        ["change_id", "is_deleted", "changed"],
    )
    payments = events.select("event_id", "loan_id", "paid_at", "amount").distinct()
    asof_df = binned_asof_join(payments, spans, "loan_id", "paid_at", "left")
    joined_df = lookup_join(
        asof_df,
        landed_loans.select("loan_id", loan_attrs.alias("landed")),
        "loan_id",
        "left",
    )
    state = (
        when(col("is_deleted"), "deleted")
        .when(col("change_id").isNotNull(), "changed")
        .when(col("landed").isNotNull() & col("paid_at").isNotNull(), "landed")
        .otherwise("unknown")
    )
    effective_attrs = when(state == "changed", col("changed")).when(
        state == "landed", col("landed")
    )
    return joined_df.withColumn("terms", effective_attrs).select(
        *payments.columns, state.alias("loan_state"), "change_id", "terms.*"
    )
