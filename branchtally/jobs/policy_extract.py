"""Validate the insurer's text extract of new and changed policies, and merge the valid records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from branchtally.clock import LogicalDate, load_stamp
from branchtally.jobs.ingest import stamped
from branchtally.operators.conform import parse_text
from branchtally.operators.merge import latest_per_key, upsert
from branchtally.sources.schemas import POLICIES
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import TableStore, Transaction

ACCEPTED_LINES = "policy_extract_accepted"
QUARANTINED_LINES = "policy_extract_quarantine"
MERGE_ACTIONS = "policy_merge_actions"

POLICY_FIELDS = POLICIES.operational()


def conform_extract(
    lines_df: DataFrame, store: TableStore, logical_date: LogicalDate = None
) -> DataFrame:
    """Store valid lines with their declared types, and quarantine the rest with their raw text and ``bad_columns``.

    Returns all lines as stored. Both tables retain earlier extracts and overwrite any with the same logical date.
    """
    with store.transaction() as txn:
        accepted_df, quarantined_df = _write_accepted_and_quarantined(
            txn, lines_df, load_stamp(logical_date)
        )
    return accepted_df.withColumns(
        {"bad_columns": lit(""), "accepted": lit(True)}
    ).unionByName(quarantined_df.drop("original").withColumn("accepted", lit(False)))


def merge_extract(
    lines_df: DataFrame, store: TableStore, logical_date: LogicalDate = None
) -> DataFrame:
    """Upsert the latest valid line for each policy into the stored policy table.

    Returns that table with a ``merge_action``: ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the policy
    is not in the extract. Only inserted and updated rows are written and timestamped, so the merge is idempotent.
    """
    load_ts = load_stamp(logical_date)
    policy_struct = struct(*POLICY_FIELDS.columns)
    with store.transaction() as txn:
        accepted_df, _ = _write_accepted_and_quarantined(txn, lines_df, load_ts)
        updates_df = latest_per_key(accepted_df, POLICIES.key, ["line_id"])
        target_df = (
            txn.read(POLICIES.name) if POLICIES.name in txn else updates_df.limit(0)
        )
        action = when(col("_stored").isNull(), "inserted").when(
            col("_stored") == policy_struct, "unchanged"
        )
        actions_df = txn.replace(
            MERGE_ACTIONS,
            updates_df.join(
                target_df.select(*POLICIES.key, policy_struct.alias("_stored")),
                POLICIES.key,
                "left",
            ).select(
                *updates_df.columns, action.otherwise("updated").alias("merge_action")
            ),
        )
        changed_df = actions_df.where(col("merge_action") != "unchanged")
        upsert(txn, POLICIES.name, stamped(changed_df, POLICIES, load_ts), POLICIES.key)
    return (
        store.read(POLICIES.name)
        .join(actions_df.select(*POLICIES.key, "merge_action"), POLICIES.key, "left")
        .fillna({"merge_action": "kept"})
    )


def _write_accepted_and_quarantined(
    txn: Transaction, lines_df: DataFrame, load_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and quarantined lines, and return both as stored."""
    is_current_load = col("loaded_at") == lit(load_ts)

    def write_and_read_back(table: str, df: DataFrame) -> DataFrame:
        txn.replace_where(
            table,
            is_current_load,
            df.drop("accepted").withColumn("loaded_at", lit(load_ts)),
        )
        return txn.read(table).where(is_current_load).drop("loaded_at")

    with scratch_scope(txn.spark):
        parsed_df = stash(parse_text(lines_df, POLICY_FIELDS), "policy-lines")
        return (
            write_and_read_back(
                ACCEPTED_LINES,
                parsed_df.where("accepted").drop("original", "bad_columns"),
            ),
            write_and_read_back(QUARANTINED_LINES, parsed_df.where(~col("accepted"))),
        )
