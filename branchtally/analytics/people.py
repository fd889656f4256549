"""Identity resolution analytics: match quality, missed matches and per-customer positions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from branchtally.functions.amounts import total
from branchtally.functions.text import digits_only, empty_as_null, real_national_id
from branchtally.operators.components import connected_components
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.operators.similarity import find_near_pairs
from branchtally.plans import identity
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID, MASTER_ID, WATERFALL
from branchtally.plans.rollups import is_completed
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.schemas import INSURANCE, LENDING
from branchtally.sources.scratch import stash


def count_by_match_method(resolved_df: DataFrame) -> DataFrame:
    return resolved_df.groupBy("match_method").agg(
        count("*").alias("row_count"), count_distinct(MASTER_ID).alias("master_count")
    )


def find_ambiguous_keys(customers: DataFrame, holders: DataFrame) -> DataFrame:
    """Return the match keys for which a rule has more than one candidate pair.

    Phone and name are compared as the concatenated string that is hashed into the master id, so keys that differ
    only in the boundary between phone and name are treated as equal.
    """
    concat_key_rule = replace(identity.BY_PHONE_AND_NAME, keys=("phone_and_name",))
    concat_key = concat("phone_number", lit("|"), "normalized_full_name")
    keyed_dfs = (
        df.withColumn("phone_and_name", concat_key) for df in (customers, holders)
    )
    pair_count = col("left_count") * col("right_count")
    return union_by_name(
        shared_keys_df.where(pair_count > 1).select(
            "loaded_at",
            lit(rule.name).alias("rule_name"),
            concat_ws("|", *rule.keys).alias("match_key"),
            col("left_count").alias("customer_count"),
            col("right_count").alias("holder_count"),
            pair_count.alias("candidate_pairs"),
            col(WATERFALL.left_id).alias("chosen_customer_id"),
            col(WATERFALL.right_id).alias("chosen_holder_id"),
        )
        for rule, shared_keys_df in replace(
            WATERFALL, rules=(identity.BY_NATIONAL_ID, concat_key_rule)
        ).shared_keys(*keyed_dfs)
    )


def build_master_id_crosswalk(resolved_df: DataFrame) -> DataFrame:
    """Return one row each time a source record's master id differs from that in its previous snapshot."""
    record_window = Window.partitionBy("source_system", "source_id").orderBy(
        "loaded_at"
    )
    return (
        identity.explode_source_records(
            resolved_df, "loaded_at", MASTER_ID, "match_method"
        )
        .select(
            "source_system",
            "source_id",
            "loaded_at",
            lag("loaded_at").over(record_window).alias("previous_loaded_at"),
            lag(MASTER_ID).over(record_window).alias("old_master_id"),
            col(MASTER_ID).alias("new_master_id"),
            lag("match_method").over(record_window).alias("old_match_method"),
            col("match_method").alias("new_match_method"),
        )
        .where(col("old_master_id") != col("new_master_id"))
    )


def build_person_clusters(customers: DataFrame, holders: DataFrame) -> DataFrame:
    """Cluster records from both systems that are transitively connected by shared match keys across all snapshots.

    Unlike a master id, a cluster is stable across phone and name changes. Each record is linked only to the
    representative record of each of its keys, so a hot key produces a star graph rather than all pairwise edges.
    """

    def build_match_key(key: Column, name: Column) -> Column:
        return struct(key.alias("key"), name.cast("string").alias("name"))

    match_keys = array(
        build_match_key(real_national_id(col("national_id")), lit(None)),
        build_match_key(empty_as_null("phone_number"), col("normalized_full_name")),
    )
    record_keys = union_by_name(
        df.select(
            lit(is_holder).alias("is_holder"),
            col(id_col).alias("source_id"),
            explode(match_keys).alias("match_key"),
        )
        for df, id_col, is_holder in (
            (customers, CUSTOMER_ID, False),
            (holders, "policy_holder_id", True),
        )
    )
    record_keys = stash(record_keys.distinct(), "record-keys")
    node_id = struct("is_holder", "source_id")
    non_null_keys = record_keys.where(col("match_key.key").isNotNull())
    representatives = non_null_keys.groupBy("match_key").agg(
        _representative_record().alias("b"), count("*").alias("records")
    )
    edges = lookup_join(
        non_null_keys, representatives.where(col("records") > 1), "match_key"
    ).select(node_id.alias("a"), "b")
    members = stash(
        record_keys.select("is_holder", "source_id")
        .distinct()
        .join(connected_components(edges), node_id == col("node"), "left")
        .select(
            "is_holder", "source_id", coalesce("component", node_id).alias("component")
        ),
        "cluster-members",
    )
    clusters = members.groupBy("component").agg(
        _representative_record().alias("first"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "component").select(
        when(col("is_holder"), INSURANCE).otherwise(LENDING).alias("source_system"),
        "source_id",
        concat(
            when(col("first.is_holder"), "ins|").otherwise("len|"), "first.source_id"
        ).alias("cluster_id"),
        "cluster_size",
    )


def _representative_record() -> Column:
    """Return an aggregate that selects the customer with the lowest id, falling back to the lowest holder id."""
    min_customer_id = F.min(when(~col("is_holder"), col("source_id")))
    return struct(
        min_customer_id.isNull().alias("is_holder"),
        coalesce(min_customer_id, F.min("source_id")).alias("source_id"),
    )


def find_near_matches(resolved_df: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched customer by name to the closest unmatched holder with the same phone.

    Expects a single snapshot. Records are deduplicated by phone and name before comparison, so repeated placeholder
    rows add little cost.
    """
    unmatched_df = stash(
        resolved_df.where(~identity.is_matched())
        .select(
            CUSTOMER_ID,
            HOLDER_ID,
            digits_only("phone_number").alias("phone"),
            "normalized_full_name",
        )
        .where(col("phone") != ""),
        "unmatched",
    ).withColumnRenamed("normalized_full_name", "name")
    customers = unmatched_df.dropna(subset=CUSTOMER_ID).drop(HOLDER_ID)
    holders = (
        unmatched_df.dropna(subset=HOLDER_ID)
        .groupBy("phone", "name")
        .agg(F.min(HOLDER_ID).alias(HOLDER_ID), count("*").alias("holders"))
    )
    best_matches = (
        find_near_pairs(
            customers.select("phone", "name").distinct(), holders, "phone", "name"
        )
        .join(holders.withColumnRenamed("name", "right_text"), ["phone", "right_text"])
        .groupBy("phone", col("left_text").alias("name"))
        .agg(
            F.min(struct("distance", HOLDER_ID)).alias("best"),
            F.sum("holders").alias("candidate_count"),
        )
    )
    return lookup_join(customers, best_matches, ["phone", "name"]).select(
        CUSTOMER_ID,
        f"best.{HOLDER_ID}",
        col("best.distance").alias("name_distance"),
        "candidate_count",
    )


def compute_customer_positions(warehouse: Warehouse) -> DataFrame:
    """Compute loan, repayment, policy and claim totals for each master customer in a single snapshot.

    Each level is pre-aggregated before the next join to avoid double counting and skew from hot keys.
    """
    join_keys = ["source_id", "source_system"]
    repayment_totals = (
        warehouse.repayments.where(is_completed())
        .groupBy("loan_id")
        .agg(total("amount").alias("repaid"))
    )
    lending_totals = (
        warehouse.loans.join(repayment_totals, "loan_id", "left")
        .groupBy(
            col(CUSTOMER_ID).alias("source_id"), lit(LENDING).alias("source_system")
        )
        .agg(
            count("*").alias("loan_count"),
            total("principal_amount").alias("principal_amount"),
            total("repaid").alias("repaid_amount"),
        )
    )
    claim_totals = warehouse.claims.groupBy("policy_id").agg(
        count("*").alias("claims"), total("claim_amount").alias("claimed")
    )
    insurance_totals = (
        warehouse.policies.join(claim_totals, "policy_id", "left")
        .groupBy(
            col("policy_holder_id").alias("source_id"),
            lit(INSURANCE).alias("source_system"),
        )
        .agg(
            count("*").alias("policy_count"),
            total("premium_amount").alias("premium_amount"),
            F.sum("claims").alias("claim_count"),
            total("claimed").alias("claim_amount"),
        )
    )
    totals = union_by_name([lending_totals, insurance_totals])
    has_loans = col("loan_count") > 0
    has_policies = col("policy_count") > 0
    holding_type = (
        when(has_loans & has_policies, "both")
        .when(has_loans, "loans")
        .when(has_policies, "policies")
    )
    return (
        identity.explode_source_records(
            warehouse.identity_resolution, MASTER_ID, "match_method"
        )
        .join(totals, join_keys, "left")
        .groupBy(MASTER_ID, "match_method")
        .agg(
            *(
                zeroifnull(F.max(metric)).alias(metric)
                for metric in totals.columns
                if metric not in join_keys
            )
        )
        .withColumn("holds", holding_type.otherwise("none"))
    )
