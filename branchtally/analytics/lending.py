"""Loan portfolio analytics on staged tables: application funnel, outstanding balances and repayment performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    year,
    zeroifnull,
)

from branchtally.functions.amounts import TOTAL_TYPE, safe_ratio, total, sum_or_zero
from branchtally.functions.dates import (
    explode_periods,
    month_index,
    month_start,
    utc_date,
    utc_midnight,
    utc_month,
)
from branchtally.functions.returns import daily_growth_factor
from branchtally.functions.sketches import distinct_sketch
from branchtally.operators.frames import union_by_name
from branchtally.operators.intervals import explode_months
from branchtally.operators.joins import lookup_join
from branchtally.plans.identity import CUSTOMER_ID
from branchtally.plans.mart import GRAIN, MONTH
from branchtally.plans.rollups import is_completed
from branchtally.sources.schemas import MONEY_TYPE

TERMINAL_STATUSES = ("closed", "defaulted")

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def compute_application_funnel(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute application counts by status, funded amounts and time to funding per branch and month."""
    funding = loans.groupBy("application_id").agg(
        total("principal_amount").alias("funded"),
        F.min("disbursement_date").alias("first_funded"),
    )
    statuses = ("approved", "rejected", "pending")
    return (
        applications.join(funding, "application_id", "left")
        .groupBy("branch_id", utc_month("applied_at").alias(MONTH))
        .agg(
            count("*").alias("application_count"),
            total("amount_requested").alias("requested_amount"),
            *(
                count_if(col("application_status") == status).alias(f"{status}_count")
                for status in statuses
            ),
            count("first_funded").alias("funded_count"),
            sum_or_zero("funded").alias("funded_amount"),
            avg(datediff("first_funded", utc_date("applied_at"))).alias(
                "avg_days_to_funding"
            ),
        )
    )


def compute_month_end_balances(
    loans: DataFrame, repayments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the open loan count and outstanding principal per branch at each month end.

    A balance carries forward until the next month with a transaction. These intervals are aggregated per branch
    before being exploded into months, and each loan's window partition has at most one row per month.
    """

    def clamp_to_first_month(month: Column) -> Column:
        return greatest(month, lit(first_month)).alias("first_month")

    disbursements = loans.select(
        "loan_id",
        "branch_id",
        clamp_to_first_month(month_start("disbursement_date")),
        col("principal_amount").alias("movement"),
    ).where(col("first_month") <= lit(last_month))
    monthly_repayments = (
        _filter_completed_through(repayments, last_month)
        .groupBy("loan_id", clamp_to_first_month(utc_month("paid_at")))
        .agg((-total("amount")).alias("movement"))
    )
    loan_window = Window.partitionBy("loan_id").orderBy("first_month")
    running_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    interval_end_month = add_months(lead("first_month").over(loan_window), -1)
    balance_intervals = (
        union_by_name([disbursements, monthly_repayments])
        .select(
            F.max("branch_id").over(running_window).alias("branch_id"),
            F.sum("movement").over(running_window).alias("balance"),
            "first_month",
            coalesce(interval_end_month, lit(last_month)).alias("last_month"),
        )
        .where(
            col("branch_id").isNotNull()
            & (col("balance") > 0)
            & (col("first_month") <= col("last_month"))
        )
        .groupBy("branch_id", "first_month", "last_month")
        .agg(count("*").alias("loans"), total("balance").alias("balance"))
    )
    return (
        explode_months(balance_intervals)
        .groupBy(*GRAIN)
        .agg(
            F.sum("loans").alias("open_loan_count"),
            total("balance").alias("outstanding_amount"),
        )
    )


def compute_vintage_curves(
    loans: DataFrame, repayments: DataFrame, last_month: date
) -> DataFrame:
    """Compute cumulative repayments for each monthly vintage by months on book, through ``last_month``."""
    vintage_loans = loans.withColumn(
        "vintage_month", month_start("disbursement_date")
    ).where(col("vintage_month") <= lit(last_month))

    def months_on_book(month: Column) -> Column:
        return greatest(month_index(month) - month_index("vintage_month"), lit(0))

    vintage_spine = (
        vintage_loans.groupBy("vintage_month")
        .agg(
            count("*").alias("loan_count"),
            total("principal_amount").alias("principal_amount"),
        )
        .withColumn(
            "months_on_book", explode(sequence(lit(0), months_on_book(lit(last_month))))
        )
    )
    vintage_repayments = (
        _filter_completed_through(repayments, last_month)
        .groupBy("loan_id", utc_month("paid_at").alias(MONTH))
        .agg(total("amount").alias("amount"))
        .join(vintage_loans.select("loan_id", "vintage_month"), "loan_id")
        .groupBy("vintage_month", months_on_book(col(MONTH)).alias("months_on_book"))
        .agg(total("amount").alias("repaid_amount"))
    )
    cumulative_repaid = F.sum("repaid_amount").over(
        Window.partitionBy("vintage_month").orderBy("months_on_book")
    )
    return (
        vintage_spine.join(
            vintage_repayments, ["vintage_month", "months_on_book"], "left"
        )
        .withColumn("repaid_amount", zeroifnull("repaid_amount"))
        .withColumn("cumulative_repaid", cumulative_repaid.cast(TOTAL_TYPE))
        .withColumn(
            "repaid_ratio",
            safe_ratio(col("cumulative_repaid"), col("principal_amount")),
        )
    )


def compute_realized_yields(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Compute the internal rate of return of each closed or defaulted loan, as a daily growth factor.

    Payments are aggregated per day before being collected, so each cash flow array has at most one entry per day.
    """
    terminal_loans = loans.where(
        col("loan_status").isin(*TERMINAL_STATUSES) & (col("principal_amount") > 0)
    )
    payments = repayments.where(is_completed() & (col("amount") > 0))
    daily_factor = daily_growth_factor(
        col("principal_amount"), col("repaid_amount"), sort_array("flows")
    )
    return (
        lookup_join(
            payments,
            terminal_loans.select("loan_id", "principal_amount", "disbursement_date"),
            "loan_id",
        )
        .withColumn("day", datediff(utc_date("paid_at"), "disbursement_date"))
        .where(col("day") > 0)
        .groupBy("loan_id", "principal_amount", "day")
        .agg(count("*").alias("payments"), total("amount").alias("amount"))
        .groupBy("loan_id", "principal_amount")
        .agg(
            F.sum("payments").alias("payment_count"),
            total("amount").alias("repaid_amount"),
            collect_list(
                struct("day", col("amount").cast("double").alias("amount"))
            ).alias("flows"),
        )
        .withColumn("daily_factor", daily_factor)
        .drop("flows")
    )


def estimate_paying_customers(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Estimate distinct paying customers per branch by month, quarter and year.

    Distinct counts are not additive, so a HyperLogLog sketch is built once per month and merged for coarser grains.
    """
    return (
        repayments.where(is_completed())
        .groupBy("loan_id", utc_month("paid_at").alias(MONTH))
        .count()
        .join(loans.select("loan_id", "branch_id", CUSTOMER_ID), "loan_id")
        .groupBy(*GRAIN)
        .agg(
            F.sum("count").alias("payments"),
            distinct_sketch(col(CUSTOMER_ID)).alias("customers"),
        )
        .select(
            "branch_id",
            explode_periods(col(MONTH), ["month", "quarter", "year"]),
            "payments",
            "customers",
        )
        .groupBy("branch_id", "grain", "period_start")
        .agg(
            F.sum("payments").alias("repayment_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def estimate_repayment_quantiles(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed payment amounts per branch and year."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            repayments.where(is_completed()),
            loans.select("loan_id", "branch_id"),
            "loan_id",
        )
        .groupBy("branch_id", year(utc_date("paid_at")).alias("year_number"))
        .agg(
            count("*").alias("repayment_count"),
            *(
                estimates[i].cast(MONEY_TYPE).alias(f"p{p}_amount")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def _filter_completed_through(repayments: DataFrame, last_month: date) -> DataFrame:
    return repayments.where(
        is_completed() & (col("paid_at") < utc_midnight(add_months(lit(last_month), 1)))
    )
