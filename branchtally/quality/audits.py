"""Audit the models against the landing tables for dropped, duplicated or ambiguous records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from branchtally.functions.amounts import TOTAL_TYPE, total, sum_or_zero
from branchtally.functions.dates import (
    in_calendar,
    instant_in_calendar,
    month_start,
    utc_midnight,
    utc_month,
)
from branchtally.operators.frames import union_by_name
from branchtally.operators.history import VALID_FROM, VALID_TO, with_next_start
from branchtally.operators.joins import lookup_join
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, explode_source_records
from branchtally.plans.mart import MONEY_MEASURES, MONTH, assemble_mart
from branchtally.plans.rollups import is_completed
from branchtally.plans.warehouse import Warehouse


def audit_fact_completeness(warehouse: Warehouse) -> DataFrame:
    """Count and sum all landed loans, repayments, policies and claims by fact table and load outcome.

    An event has a valid dimension version if and only if the first version of its key starts at or before the event.
    The audit uses this rule instead of the fact tables' own joins, so it verifies them independently.
    """

    def get_first_valid_from(versions: DataFrame, key: Column, alias: str) -> DataFrame:
        return versions.groupBy(key).agg(F.min(VALID_FROM).alias(alias))

    versions = warehouse.customer_versions
    branches = get_first_valid_from(
        warehouse.dim_branch, col("branch_id"), "branch_since"
    )
    borrowers = get_first_valid_from(versions, col(CUSTOMER_ID), "customer_since")
    holders = get_first_valid_from(
        versions, col(HOLDER_ID).alias("policy_holder_id"), "customer_since"
    )
    loans = lookup_join(
        lookup_join(warehouse.loans, branches, "branch_id", "left"),
        borrowers,
        CUSTOMER_ID,
        "left",
    )
    policies = lookup_join(warehouse.policies, holders, "policy_holder_id", "left")
    has_parent = lit(True).alias("has_parent")
    repayments = lookup_join(
        warehouse.repayments,
        loans.select("loan_id", "branch_since", "customer_since", has_parent),
        "loan_id",
        "left",
    )
    claims = lookup_join(
        warehouse.claims,
        policies.select("policy_id", "customer_since", has_parent),
        "policy_id",
        "left",
    )

    def has_no_version_at(event_time: Column, valid_from_column: str) -> Column:
        return col(valid_from_column).isNull() | (event_time < col(valid_from_column))

    def classify_lending_event(event_time: Column) -> Column:
        return (
            when(
                ~instant_in_calendar(event_time, warehouse.calendar), "outside_calendar"
            )
            .when(has_no_version_at(event_time, "branch_since"), "no_branch_version")
            .when(
                has_no_version_at(event_time, "customer_since"), "no_customer_version"
            )
        )

    def classify_insurance_event(event_time: Column) -> Column:
        return when(
            ~instant_in_calendar(event_time, warehouse.calendar), "outside_calendar"
        ).when(has_no_version_at(event_time, "customer_since"), "kept_without_customer")

    def label_outcomes(
        fact: str, df: DataFrame, amount_column: str, *outcomes: Column
    ) -> DataFrame:
        outcome = coalesce(*outcomes, lit("kept"))
        return df.select(
            lit(fact).alias("fact"),
            outcome.alias("outcome"),
            col(amount_column).alias("amount"),
        )

    orphan_outcome = when(col("has_parent").isNull(), "no_parent")
    coverage_end_outcome = when(
        ~in_calendar(col("coverage_end_date"), warehouse.calendar), "outside_calendar"
    )
    disbursed_at = utc_midnight("disbursement_date")
    coverage_start = utc_midnight("coverage_start_date")
    return (
        union_by_name(
            [
                label_outcomes(
                    "fact_disbursement",
                    loans,
                    "principal_amount",
                    classify_lending_event(disbursed_at),
                ),
                label_outcomes(
                    "fact_repayment",
                    repayments,
                    "amount",
                    orphan_outcome,
                    classify_lending_event(col("paid_at")),
                ),
                label_outcomes(
                    "fact_policy",
                    policies,
                    "premium_amount",
                    coverage_end_outcome,
                    classify_insurance_event(coverage_start),
                ),
                label_outcomes(
                    "fact_claim",
                    claims,
                    "claim_amount",
                    orphan_outcome,
                    classify_insurance_event(col("filed_at")),
                ),
            ]
        )
        .groupBy("fact", "outcome")
        .agg(count("*").alias("row_count"), total("amount").alias("amount_total"))
    )


def reconcile_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Compare the mart's monthly monetary totals with the raw landing totals for each month with landed rows."""
    landing_measures = {
        "loan_disbursement_amount": (
            warehouse.loans,
            month_start("disbursement_date"),
            sum_or_zero("principal_amount"),
        ),
        "repayment_amount": (
            warehouse.repayments,
            utc_month("paid_at"),
            sum_or_zero("amount", is_completed()),
        ),
        "claim_amount": (
            warehouse.claims,
            utc_month("filed_at"),
            sum_or_zero("claim_amount"),
        ),
    }
    landing_totals = union_by_name(
        df.groupBy(lit(measure).alias("measure"), month.alias(MONTH)).agg(
            amount.alias("landed_total")
        )
        for measure, (df, month, amount) in landing_measures.items()
    )
    mart_totals = (
        assemble_mart(
            warehouse.monthly_disbursements,
            warehouse.monthly_repayments,
            warehouse.monthly_claims,
        )
        .unpivot(MONTH, list(MONEY_MEASURES), "measure", "amount")
        .groupBy("measure", MONTH)
        .agg(total("amount").alias("mart_total"))
    )
    difference = (col("mart_total") - col("landed_total")).cast(TOTAL_TYPE)
    return (
        landing_totals.join(mart_totals, ["measure", MONTH], "left")
        .withColumn("mart_total", zeroifnull("mart_total"))
        .withColumns({"difference": difference, "agrees": difference == 0})
    )


def find_window_conflicts(dim_customer: DataFrame) -> DataFrame:
    """Find versions that are still valid when the same source record's next version starts under another master ID.

    Joining facts on the stored validity window would double-count them during the overlap.
    """
    source_records = explode_source_records(
        dim_customer, "customer_key", VALID_FROM, VALID_TO
    )
    valid_to = col(VALID_TO)
    next_valid_from = col("next_valid_from_ts")
    return (
        with_next_start(source_records, "source_system", "source_id")
        .where(
            next_valid_from.isNotNull()
            & (valid_to.isNull() | (valid_to > next_valid_from))
        )
        .select(
            "source_system",
            "source_id",
            "customer_key",
            VALID_FROM,
            valid_to,
            next_valid_from,
            when(valid_to.isNull(), "open_ended")
            .otherwise("overlap")
            .alias("conflict_type"),
        )
    )
