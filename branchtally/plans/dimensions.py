"""The date dimension and the SCD Type 2 dimensions for branches and master customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    date_format,
    explode,
    lit,
    month,
    sequence,
    weekday,
    year,
)

from branchtally.clock import CALENDAR_HORIZON
from branchtally.functions.dates import date_key, month_start
from branchtally.operators.history import VALID_FROM, HistorySpec
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, MASTER_ID

BRANCH_HISTORY = HistorySpec(
    key="branch_id",
    surrogate="branch_key",
    tracked=("branch_name", "city", "opened_at"),
)

# The two source ids are not tracked: each version keeps the ids from its first snapshot.
CUSTOMER_HISTORY = HistorySpec(
    key=MASTER_ID,
    surrogate="customer_key",
    tracked=(
        "match_method",
        "national_id",
        "phone_number",
        "normalized_full_name",
        "primary_branch_id",
        "lending_full_name",
        "insurance_full_name",
        "lending_email",
        "insurance_email",
    ),
)


def calendar_days(run_df: DataFrame) -> DataFrame:
    """Build the date dimension centered on the ``run_date`` of a single-row DataFrame; empty if that date is null."""
    horizon_days = CALENDAR_HORIZON.days
    offsets = explode(sequence(lit(-horizon_days), lit(horizon_days)))
    day = date_add("run_date", "offset")
    return (
        run_df.dropna(subset="run_date")
        .withColumn("offset", offsets)
        .select(
            date_key(day).alias("date_key"),
            day.alias("date_day"),
            (weekday(day) + 1).alias("iso_day_of_week"),
            date_format(day, "MMMM").alias("month_name"),
            year(day).alias("year_number"),
            month(day).alias("month_number"),
            date_format(day, "yyyy-MM").alias("year_month_label"),
            month_start(day).alias("month_start_date"),
            (weekday(day) >= 5).alias("is_weekend"),
        )
    )


def customer_trail(customer_360: DataFrame) -> DataFrame:
    """Project resolved rows to the columns the facts and mart need: ids, branch, version start and load time."""
    return CUSTOMER_HISTORY.mark_starts(customer_360).select(
        MASTER_ID, CUSTOMER_ID, HOLDER_ID, "primary_branch_id", VALID_FROM, "loaded_at"
    )


def customer_digest(trail_df: DataFrame) -> DataFrame:
    """Aggregate ``customer_trail`` so that its size scales with the number of versions rather than snapshots.

    Each output row represents ``snapshot_count`` rows with the same ids and branch. A row that starts a version
    remains separate and has a non-null ``valid_from_ts``.
    """
    without_load_ts = trail_df.drop("loaded_at")
    return without_load_ts.groupBy(*without_load_ts.columns).agg(
        count("*").alias("snapshot_count")
    )
