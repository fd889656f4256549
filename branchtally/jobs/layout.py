"""Physical layout of the fact tables, which provides data skipping in place of database indexes.

Facts are partitioned by month, so date range queries prune other months. Within a partition, rows are sorted by
branch, customer and id, so file and page statistics can skip other branches and customers. Bloom filters cover
point lookups on ids and customers, which that sort order does not cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    make_date,
    unhex,
    when,
)

from branchtally.functions.amounts import total
from branchtally.functions.dates import date_key
from branchtally.operators.frames import union_by_name
from branchtally.plans.mart import MONTH
from branchtally.session import map_concurrently
from branchtally.sources.files import TableSource
from branchtally.sources.store import TableStore, Transaction

HASHED_KEYS = ("branch_key", "customer_key")


@dataclass(frozen=True)
class FactLayout:
    date_key: str
    amount: str
    order: tuple[str, ...]
    filtered: tuple[str, ...]


FACT_LAYOUTS = {
    "fact_disbursement": FactLayout(
        "disbursement_date_key",
        "loan_disbursement_amount",
        order=("branch_id", "customer_key", "loan_id"),
        filtered=("customer_key", "loan_id"),
    ),
    "fact_repayment": FactLayout(
        "payment_date_key",
        "repayment_amount",
        order=("branch_id", "customer_key", "loan_id", "repayment_id"),
        filtered=("customer_key", "loan_id", "repayment_id"),
    ),
    "fact_policy": FactLayout(
        "coverage_start_date_key",
        "premium_amount",
        order=("customer_key", "policy_id"),
        filtered=("policy_id",),
    ),
    "fact_claim": FactLayout(
        "filed_date_key",
        "claim_amount",
        order=("customer_key", "policy_id", "claim_id"),
        filtered=("policy_id", "claim_id"),
    ),
}


def store_fact(
    txn: Transaction, fact: str, df: DataFrame, months: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite a fact table, or only the given ``months``, adding the partition column ``month_start_date``.

    The sort key ends with the fact's id, so a skewed month, branch or customer is spread over many tasks and files.
    """
    layout = FACT_LAYOUTS[fact]
    year_and_month = (col(layout.date_key) / 100).cast("int")
    month = make_date((year_and_month / 100).cast("int"), year_and_month % 100, lit(1))
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in layout.filtered
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    sorted_df = _sort_fact_rows(df.withColumn(MONTH, month), [MONTH, *layout.order])
    if months is None:
        return txn.replace(fact, sorted_df, [MONTH], options)
    return txn.replace_partitions(fact, sorted_df, MONTH, map(str, months), options)


def _sort_fact_rows(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort fact rows, shuffling hashed keys as binary because they dominate row size. Non-hex keys stay strings."""
    binary_cols = {key: f"_{key}_bytes" for key in HASHED_KEYS if key in df.columns}
    packed_df = df
    for key, binary_col in binary_cols.items():
        is_hex = lower(F.hex(unhex(key))).eqNullSafe(col(key))
        packed_df = packed_df.withColumn(binary_col, when(is_hex, unhex(key)))
        packed_df = packed_df.withColumn(key, when(isnull(binary_col), col(key)))
    packed_df = packed_df.sort(
        *(
            name
            for column in sort_cols
            for name in (binary_cols.get(column), column)
            if name
        )
    )
    restored_keys = {
        key: coalesce(key, lower(F.hex(binary_col)))
        for key, binary_col in binary_cols.items()
    }
    return packed_df.withColumns(restored_keys).select(df.columns)


def store_facts(models: TableSource, store: TableStore) -> None:
    """Overwrite all four fact tables in a single commit."""
    with store.transaction() as txn:
        map_concurrently(
            store.spark,
            lambda fact: store_fact(txn, fact, models.read(fact)),
            FACT_LAYOUTS,
        )


def read_facts_between(
    store: TableSource, fact: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a fact table over an inclusive date range, scanning only the matching month partitions."""
    start, end = lit(start_date), lit(end_date)
    return store.read(fact).where(
        col(MONTH).between(lit(start_date.replace(day=1)), end)
        & col(FACT_LAYOUTS[fact].date_key).between(date_key(start), date_key(end))
    )


def summarize_partitions(store: TableSource) -> DataFrame:
    """Return control totals for each month partition of each fact table."""
    facts_df = union_by_name(
        store.read(fact).select(
            lit(fact).alias("fact"),
            MONTH,
            col(layout.date_key).alias("date_key"),
            "customer_key",
            col(layout.amount).alias("amount"),
        )
        for fact, layout in FACT_LAYOUTS.items()
    )
    return facts_df.groupBy("fact", MONTH).agg(
        count("*").alias("row_count"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
        count_distinct("customer_key").alias("customer_versions"),
        total("amount").alias("amount_total"),
    )
