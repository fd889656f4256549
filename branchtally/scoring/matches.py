"""Probabilistic record linkage between customers and policy holders, trained on pairs that have national IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    struct,
    when,
    year,
)

from branchtally.functions.amounts import safe_ratio
from branchtally.functions.dates import utc_date
from branchtally.functions.text import digits_only, empty_as_null, real_national_id
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.plans.identity import CUSTOMER_ID
from branchtally.scoring.logistic import (
    HOLDOUT_COLUMN,
    ScoringResult,
    fit_and_score,
    log_scale,
)
from branchtally.sources.scratch import stash

BLOCKING_KEYS = ("phone", "email", "name")

# Skip key values with more rows than this in either system: placeholders and very common names are not identifying.
MAX_BLOCK_SIZE = 20

HOLDOUT_FROM_YEAR = 2023


def score_matches(customers: DataFrame, holders: DataFrame) -> ScoringResult:
    """Score each customer and policy holder pair in a single snapshot that shares a phone, email or name.

    National IDs are used only for the label, so the model generalizes to pairs without them. Customers who signed
    up in ``HOLDOUT_FROM_YEAR`` or later are held out.
    """
    normalized_dfs = [
        _normalize_person_records(customers, CUSTOMER_ID, False),
        _normalize_person_records(holders, "policy_holder_id", True),
    ]
    people = stash(union_by_name(normalized_dfs), "people")

    def select_match_attributes(
        is_holder: bool, id_column: str, alias: str
    ) -> DataFrame:
        df = people.where(col("is_holder") == is_holder)
        return df.select(
            col("id").alias(id_column),
            struct(*BLOCKING_KEYS, "national_id", "signed_up").alias(alias),
        )

    candidate_pairs = (
        _generate_candidate_pairs(people)
        .join(select_match_attributes(False, "customer_id", "customer"), "customer_id")
        .join(
            select_match_attributes(True, "policy_holder_id", "holder"),
            "policy_holder_id",
        )
        .withColumns(
            {
                "same_person": col("customer.national_id") == col("holder.national_id"),
                HOLDOUT_COLUMN: year("customer.signed_up") >= HOLDOUT_FROM_YEAR,
            }
        )
    )
    features = {
        "shared_keys": col("shared_keys"),
        "several_keys": col("shared_keys") > 1,
        "rarest_key_pairs": log_scale("rarest_key_pairs"),
        "emails_differ": col("customer.email") != col("holder.email"),
        "name_difference": _normalized_edit_distance("name"),
        "phone_difference": _normalized_edit_distance("phone"),
        **{
            f"same_{key}": col(f"customer.{key}") == col(f"holder.{key}")
            for key in BLOCKING_KEYS
        },
    }
    output_columns = [
        "customer_id",
        "policy_holder_id",
        "shared_keys",
        "same_person",
        HOLDOUT_COLUMN,
    ]
    return fit_and_score(
        candidate_pairs, output_columns, features, "same_person", "match_probability"
    )


def _normalize_person_records(
    staged_df: DataFrame, id_column: str, is_holder: bool
) -> DataFrame:
    return staged_df.select(
        lit(is_holder).alias("is_holder"),
        col(id_column).alias("id"),
        empty_as_null(digits_only("phone_number")).alias("phone"),
        empty_as_null(lower("email")).alias("email"),
        empty_as_null("normalized_full_name").alias("name"),
        real_national_id(col("national_id")).alias("national_id"),
        utc_date("created_at").alias("signed_up"),
    )


def _generate_candidate_pairs(people: DataFrame) -> DataFrame:
    """Return candidate pairs with their ``shared_keys`` count. Oversized blocks are dropped before collecting IDs."""
    block_columns = ["key", "value"]
    is_holder = col("is_holder")
    key_values = people.unpivot(
        ["is_holder", "id"], list(BLOCKING_KEYS), *block_columns
    ).dropna(subset="value")
    valid_blocks = (
        key_values.groupBy(*block_columns)
        .agg(
            count_if(~is_holder).alias("customers"),
            count_if(is_holder).alias("holders"),
        )
        .where(
            col("customers").between(1, MAX_BLOCK_SIZE)
            & col("holders").between(1, MAX_BLOCK_SIZE)
        )
        .select(*block_columns, (col("customers") * col("holders")).alias("pairs"))
    )
    return (
        lookup_join(key_values, valid_blocks, block_columns)
        .groupBy(*block_columns, "pairs")
        .agg(
            collect_list(when(~is_holder, col("id"))).alias("customers"),
            collect_list(when(is_holder, col("id"))).alias("holders"),
        )
        .withColumn("customer_id", explode("customers"))
        .withColumn("policy_holder_id", explode("holders"))
        .groupBy("customer_id", "policy_holder_id")
        .agg(
            count("*").cast("int").alias("shared_keys"),
            F.min("pairs").alias("rarest_key_pairs"),
        )
    )


def _normalized_edit_distance(key: str) -> Column:
    """Return the Levenshtein distance divided by the length of the longer string, or 1 if either is null."""
    left = col(f"customer.{key}")
    right = col(f"holder.{key}")
    return coalesce(
        safe_ratio(levenshtein(left, right), greatest(length(left), length(right))),
        lit(1),
    )
