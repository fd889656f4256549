"""Named analytics queries over a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from branchtally.analytics import insurance, lending, loan_states, people
from branchtally.clock import DEFAULT_RUN_DATE, Calendar
from branchtally.operators.history import VALID_FROM
from branchtally.operators.snapshots import history_with_deletes, snapshot_changes
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, is_matched
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.schemas import CUSTOMERS, LOAN_CHANGES, LOANS, REPAYMENT_EVENTS

CUSTOMER_ATTRIBUTES = (
    "national_id",
    "phone_number",
    "full_name",
    "email",
    "primary_branch_id",
)


def match_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct master customers per match method."""
    return people.count_by_match_method(
        Warehouse.over_folder(spark, data_dir).identity_resolution
    )


def customers_in_both_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions matched across the lending and insurance systems."""
    versions = Warehouse.over_folder(spark, data_dir).dim_customer.where(is_matched())
    return versions.select(
        "customer_key", CUSTOMER_ID, HOLDER_ID, "match_method", VALID_FROM, "is_current"
    )


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match keys with multiple candidate pairs, of which identity resolution can select only one."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return people.find_ambiguous_keys(warehouse.customers, warehouse.holders)


def master_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a crosswalk from old to new master ids for downstream systems that store them."""
    return people.build_master_id_crosswalk(
        Warehouse.over_folder(spark, data_dir).identity_resolution
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer and holder a cluster id that is stable across snapshots and duplicate sign-ups."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return people.build_person_clusters(warehouse.customers, warehouse.holders)


def near_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate holder for each currently unmatched customer with a likely name typo."""
    return people.find_near_matches(
        Warehouse.over_folder(spark, data_dir).keep_newest_people().identity_resolution
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive customer snapshots."""
    customers = ParquetTableSource(spark, data_dir).read(CUSTOMERS.name)
    return snapshot_changes(
        customers, *CUSTOMERS.key, [*CUSTOMER_ATTRIBUTES, "created_at"]
    )


def customer_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of lending customers, closing a version on an attribute change or a delete."""
    customers = ParquetTableSource(spark, data_dir).read(CUSTOMERS.name)
    return history_with_deletes(customers, *CUSTOMERS.key, CUSTOMER_ATTRIBUTES)


def customer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan, repayment, policy and claim totals for each current master customer."""
    return people.compute_customer_positions(
        Warehouse.over_folder(spark, data_dir).keep_newest_people()
    )


def loan_state_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repayment event with its loan's branch, principal and status as of the payment time."""
    source = ParquetTableSource(spark, data_dir)
    return loan_states.join_loan_state_at_payment(
        *(source.read(spec.name) for spec in (REPAYMENT_EVENTS, LOAN_CHANGES, LOANS))
    )


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application-to-funding funnel per branch and application month."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return lending.compute_application_funnel(warehouse.applications, warehouse.loans)


def month_end_outstanding(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return month-end outstanding principal per branch, from the calendar's first month through the run month."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    first_month = warehouse.calendar.first_day.replace(day=1)
    last_month = run_date.replace(day=1)
    return lending.compute_month_end_balances(
        warehouse.loans, warehouse.repayments, first_month, last_month
    )


def loan_vintage_curves(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return cumulative repayments for each monthly loan vintage by months on book."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    return lending.compute_vintage_curves(
        warehouse.loans, warehouse.repayments, run_date.replace(day=1)
    )


def realized_loan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internal rate of return of each closed or defaulted loan."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return lending.compute_realized_yields(warehouse.loans, warehouse.repayments)


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per branch by month, quarter and year."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return lending.estimate_paying_customers(warehouse.loans, warehouse.repayments)


def approx_repayment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate repayment amount percentiles per branch and year."""
    warehouse = Warehouse.over_folder(spark, data_dir)
    return lending.estimate_repayment_quantiles(warehouse.loans, warehouse.repayments)


def monthly_loss_ratio(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the loss ratio per product and month, from the calendar's first day through the run date."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date)
    reporting_period = Calendar(warehouse.calendar.first_day, run_date)
    return insurance.compute_loss_ratios(
        warehouse.policies, warehouse.claims, reporting_period
    )


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's continuous periods of active coverage."""
    return insurance.compute_coverage_spells(
        Warehouse.over_folder(spark, data_dir).policies
    )
