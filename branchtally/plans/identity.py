"""Identity resolution between lending customers and insurance policy holders.

The two systems share no key. Records are matched within each snapshot, first by national id and then by phone
and name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from branchtally.functions.keys import surrogate_key
from branchtally.functions.text import normalize_name
from branchtally.operators.matching import MatchRule, MatchWaterfall
from branchtally.sources.schemas import INSURANCE, LENDING

MASTER_ID = "master_customer_id"
CUSTOMER_ID = "lending_customer_id"
HOLDER_ID = "insurance_policy_holder_id"

BY_NATIONAL_ID = MatchRule("national_id", ("national_id",))
BY_PHONE_AND_NAME = MatchRule(
    "phone_and_name", ("phone_number", "normalized_full_name")
)
UNMATCHED_LENDING = "unmatched_lending"
UNMATCHED_INSURANCE = "unmatched_insurance"

WATERFALL = MatchWaterfall(
    CUSTOMER_ID, "policy_holder_id", "loaded_at", (BY_NATIONAL_ID, BY_PHONE_AND_NAME)
)

# For each match method, the prefix and the columns that are hashed into the master id.
MASTER_ID_PARTS = {
    BY_NATIONAL_ID.name: ("nid", BY_NATIONAL_ID.keys),
    BY_PHONE_AND_NAME.name: ("ph", BY_PHONE_AND_NAME.keys),
    UNMATCHED_LENDING: ("len", (CUSTOMER_ID,)),
    UNMATCHED_INSURANCE: ("ins", (HOLDER_ID,)),
}

RESOLVED_COLUMNS = (
    MASTER_ID,
    CUSTOMER_ID,
    HOLDER_ID,
    "match_method",
    "loaded_at",
    *BY_NATIONAL_ID.keys,
    *BY_PHONE_AND_NAME.keys,
)

# The ``record_source`` audit value for resolved rows and the customer dimension.
RECORD_SOURCE = "int_customer_identity_resolution"


def customer_360(
    customers: DataFrame, holders: DataFrame, parts: int | None = None
) -> DataFrame:
    """Return one row per master customer and snapshot, with the attributes from both source systems.

    Every staged customer and holder appears exactly once. If both systems have a national id, phone or name, the
    lending value takes precedence. If ``parts`` is set, the output has that many partitions, and a person's snapshots
    are adjacent within one partition.
    """

    def select_with_prefix(df: DataFrame, prefix: str, *source_cols: str) -> DataFrame:
        shared_cols = ("national_id", "phone_number", "full_name", "email")
        return df.selectExpr(
            "loaded_at",
            *source_cols,
            *(f"{column} AS {prefix}_{column}" for column in shared_cols),
        )

    def coalesce_sources(column: str) -> Column:
        return expr(f"coalesce(lending_{column}, insurance_{column})")

    joined_df = WATERFALL.side_by_side(
        WATERFALL.pairs(customers, holders),
        select_with_prefix(customers, "lending", CUSTOMER_ID, "primary_branch_id"),
        select_with_prefix(holders, "insurance", "policy_holder_id"),
        parts,
    )
    unmatched_method = when(col(CUSTOMER_ID).isNull(), UNMATCHED_INSURANCE).otherwise(
        UNMATCHED_LENDING
    )
    return joined_df.select(
        CUSTOMER_ID,
        col("policy_holder_id").alias(HOLDER_ID),
        coalesce("rule_name", unmatched_method).alias("match_method"),
        coalesce_sources("national_id").alias("national_id"),
        coalesce_sources("phone_number").alias("phone_number"),
        normalize_name(coalesce_sources("full_name")).alias("normalized_full_name"),
        "primary_branch_id",
        "lending_full_name",
        "insurance_full_name",
        "lending_email",
        "insurance_email",
        lit(RECORD_SOURCE).alias("record_source"),
        "loaded_at",
    ).select(master_id().alias(MASTER_ID), "*")


def resolved_identities(customer_360: DataFrame) -> DataFrame:
    """Select only the match results: ids, match method, load time and the coalesced match keys."""
    return customer_360.select(*RESOLVED_COLUMNS)


def master_id() -> Column:
    """Return the master id of a resolved row. It hashes the match key, so it changes if the key or method changes."""
    return coalesce(
        *(
            when(
                col("match_method") == method,
                surrogate_key(lit(prefix), *map(col, columns)),
            )
            for method, (prefix, columns) in MASTER_ID_PARTS.items()
        )
    )


def is_matched() -> Column:
    """Return whether a resolved row has a record in both source systems."""
    return col(CUSTOMER_ID).isNotNull() & col(HOLDER_ID).isNotNull()


def explode_source_records(resolved: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each resolved row into one row per source record, with ``source_system`` and ``source_id``."""
    source_id_cols = [col(CUSTOMER_ID).alias(LENDING), col(HOLDER_ID).alias(INSURANCE)]
    return resolved.unpivot(
        list(columns), source_id_cols, "source_system", "source_id"
    ).dropna(subset="source_id")
