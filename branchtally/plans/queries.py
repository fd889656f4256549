"""Named queries for the warehouse models, computed directly from a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from branchtally.clock import DEFAULT_RUN_DATE
from branchtally.functions.dates import utc_date
from branchtally.operators.frames import row_counts, union_by_name
from branchtally.plans import dimensions, mart, staging
from branchtally.plans.facts import AUDIT_COLUMNS
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, MASTER_ID
from branchtally.plans.warehouse import FACTS, STAGING_SPECS, Warehouse
from branchtally.sources.scratch import stash


def staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of the eight staging models, keeping the columns that staging renames or adds."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    optional_columns = (CUSTOMER_ID, "record_status", "normalized_full_name")

    def select_staging_columns(model: str) -> DataFrame:
        spec = STAGING_SPECS[model]
        df = warehouse.read(model)
        if spec.name in staging.STATUS_COLUMNS:
            df = df.withColumnRenamed(
                staging.STATUS_COLUMNS[spec.name], "record_status"
            )
        return df.select(
            lit(model).alias("model"),
            col(staging.staged_column_name(spec, spec.id_column)).alias("record_id"),
            "loaded_at",
            *(column for column in optional_columns if column in df.columns),
            *AUDIT_COLUMNS,
        )

    return union_by_name(map(select_staging_columns, STAGING_SPECS)).select(
        "model", "record_id", "loaded_at", *optional_columns, *AUDIT_COLUMNS
    )


def stage_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed branch rows with audit columns."""
    return Warehouse.over_folder(spark, data_dir).branches


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed customer rows with the normalized name used for matching."""
    return Warehouse.over_folder(spark, data_dir).customers


def stage_policy_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed policy holder rows with the normalized name used for matching."""
    return Warehouse.over_folder(spark, data_dir).holders


def stage_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan applications with warehouse column names."""
    return Warehouse.over_folder(spark, data_dir).applications


def stage_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with warehouse column names."""
    return Warehouse.over_folder(spark, data_dir).loans


def stage_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repayments with warehouse column names."""
    return Warehouse.over_folder(spark, data_dir).repayments


def stage_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies with warehouse column names."""
    return Warehouse.over_folder(spark, data_dir).policies


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with warehouse column names."""
    return Warehouse.over_folder(spark, data_dir).claims


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customers to holders within each snapshot, assigning a master ID to each pair or unmatched record."""
    return Warehouse.over_folder(spark, data_dir).identity_resolution


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master customer per snapshot, with the branch, names and emails from both systems."""
    return Warehouse.over_folder(spark, data_dir).customer_360


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the calendar range around the latest branch load date."""
    branches = Warehouse.over_folder(spark, data_dir).branches
    return dimensions.calendar_days(
        branches.agg(utc_date(F.max("loaded_at")).alias("run_date"))
    )


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 branch dimension, with one row per branch version."""
    return Warehouse.over_folder(spark, data_dir).dim_branch


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension, with one row per master customer version."""
    return Warehouse.over_folder(spark, data_dir).dim_customer


def fact_disbursement(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return loans keyed to the branch and customer versions valid on the disbursement date."""
    return Warehouse.over_folder(spark, data_dir, run_date).fact_disbursement


def fact_disbursement_backdated(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the disbursement fact plus loans that predate dimension history, keyed to the earliest versions."""
    return Warehouse.over_folder(
        spark, data_dir, run_date
    ).fact_disbursement_backdated.drop(*AUDIT_COLUMNS)


def fact_repayment(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return repayments keyed to the branch and customer versions valid at payment time."""
    return Warehouse.over_folder(spark, data_dir, run_date).fact_repayment


def fact_policy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return policies keyed to the customer version valid on the coverage start date."""
    return Warehouse.over_folder(spark, data_dir, run_date).fact_policy


def fact_claim(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return claims keyed to the customer version valid at filing time."""
    return Warehouse.over_folder(spark, data_dir, run_date).fact_claim


def fact_row_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the row count of each fact table, as a quick sanity check of a build."""
    warehouse = Warehouse.over_folder(
        spark, data_dir, run_date
    ).resolve_identities_once()
    return row_counts({fact: warehouse.read(fact) for fact in FACTS}, "fact")


def daily_loan_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayments by loan and day."""
    return Warehouse.over_folder(spark, data_dir).daily_loan_cashflow


def policy_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy with its claim count and its approved and settled amounts."""
    return Warehouse.over_folder(spark, data_dir).policy_claim_summary


def monthly_disbursements(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the disbursed amount and loan count per branch and month."""
    return Warehouse.over_folder(spark, data_dir, run_date).monthly_disbursements


def monthly_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed repayments by branch and month."""
    return Warehouse.over_folder(spark, data_dir).monthly_repayments


def monthly_active_policies(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate active policies by coverage month and the holder's lending branch."""
    return Warehouse.over_folder(spark, data_dir, run_date).monthly_active_policies


def monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by branch and filing month as the mart does, counting each once per holder snapshot."""
    return Warehouse.over_folder(spark, data_dir).monthly_claims


def monthly_claims_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by month, counting each once under the holder's branch as of filing."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return mart.monthly_claims_as_of_filing(
        warehouse.claims, warehouse.policies, warehouse.customer_360
    )


def monthly_cross_sell(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count customers who both borrowed and were insured, per branch and month."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    links = warehouse.customer_links.select(
        MASTER_ID, CUSTOMER_ID, HOLDER_ID, "primary_branch_id"
    ).distinct()
    warehouse.pin("customer_links", stash(links, "customer-links"))
    return warehouse.monthly_cross_sell


def branch_monthly_performance(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the mart of lending, insurance and cross-sell measures per branch and month."""
    return (
        Warehouse.over_folder(spark, data_dir, run_date)
        .resolve_identities_once()
        .branch_monthly_performance
    )


def branch_monthly_performance_adjusted(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the mart, including loans that predate the first snapshot and counting each claim once."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    warehouse.pin("customer_trail", stash(warehouse.customer_trail, "customer-trail"))
    return warehouse.resolve_identities_once().branch_monthly_performance_adjusted
