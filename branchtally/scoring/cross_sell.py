"""Cross-sell model that scores lending customers on their propensity to hold insurance."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, dayofmonth, lit

from branchtally.functions.dates import utc_date
from branchtally.functions.text import real_national_id
from branchtally.plans.identity import CUSTOMER_ID, WATERFALL
from branchtally.plans.warehouse import Warehouse
from branchtally.scoring.logistic import (
    HOLDOUT_COLUMN,
    ScoringResult,
    fit_and_score,
    log_scale,
)

# Hold out customers who signed up on or after this day of the month: a representative sample of about a third.
HOLDOUT_FROM_DAY = 22


def score_cross_sell(warehouse: Warehouse) -> ScoringResult:
    """Score every customer in a single snapshot. Insurance data is used only for the label, as prospects have none."""
    customers = warehouse.customers
    active_holder_ids = (
        warehouse.policies.where(col("policy_status") == "active")
        .select("policy_holder_id")
        .distinct()
    )
    insured_customers = (
        WATERFALL.pairs(customers, warehouse.holders)
        .join(active_holder_ids, "policy_holder_id")
        .select(CUSTOMER_ID, lit(True).alias("is_insured"))
    )
    application_stats = warehouse.applications.groupBy(CUSTOMER_ID).agg(
        count("*").alias("applications"),
        (F.sum("amount_requested").cast("double") / count("*")).alias("mean_requested"),
    )
    loan_counts = warehouse.loans.groupBy(CUSTOMER_ID).agg(count("*").alias("loans"))
    signup_date = utc_date("created_at")
    examples = (
        customers.join(insured_customers, CUSTOMER_ID, "left")
        .join(application_stats, CUSTOMER_ID, "left")
        .join(loan_counts, CUSTOMER_ID, "left")
        .fillna({"is_insured": False, "mean_requested": 0.0})
        .withColumns(
            {
                "customer_id": col(CUSTOMER_ID),
                HOLDOUT_COLUMN: dayofmonth(signup_date) >= HOLDOUT_FROM_DAY,
            }
        )
    )
    features = {
        "has_requested": col("mean_requested") > 0,
        "mean_requested": log_scale("mean_requested"),
        "applications": log_scale("applications"),
        "loans": log_scale("loans"),
        "has_email": col("email").isNotNull(),
        "has_national_id": real_national_id(col("national_id")).isNotNull(),
        "years_as_customer": datediff(utc_date("loaded_at"), signup_date) / 365.25,
    }
    output_columns = ["customer_id", "is_insured", HOLDOUT_COLUMN, "mean_requested"]
    return fit_and_score(examples, output_columns, features, "is_insured", "propensity")
