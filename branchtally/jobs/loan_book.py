"""Co-bucket loans and repayments so that per-loan joins and aggregations need no shuffle.

Both tables are bucketed identically by ``loan_id`` and sorted within each bucket. A skewed loan that would fill half a
bucket on its own would make that bucket's task a straggler in every downstream job. Its repayments go to a third table
instead, range-partitioned into numbered, chronologically ordered blocks of roughly equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from branchtally.functions.amounts import TOTAL_TYPE
from branchtally.operators.frames import union_by_name
from branchtally.session import map_concurrently
from branchtally.sources.catalog import (
    ViewName,
    register_external_table,
    qualify_name,
    swap_views,
)
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import LOANS, REPAYMENTS
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import BucketSpec, StoreSnapshot, TableStore

BOOK_SCHEMA = "loan_book"
BOOKED_LOANS = "loans"
ORDINARY = "ordinary_repayments"
LARGE = "large_loan_repayments"
ENTRY_ORDER = ("paid_at", "repayment_id")

ROWS_PER_BUCKET = 4_000_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
MIN_LARGE_LOAN_ROWS = 1_000


def store_loan_book(
    landing: TableSource,
    store: TableStore,
    database: str = BOOK_SCHEMA,
    buckets: int | None = None,
) -> None:
    """Overwrite the three tables in one commit and register them. By default, ``buckets`` scales with repayment count."""
    spark = store.spark
    repayments = landing.read(REPAYMENTS.name)
    row_count = repayments.count()
    sort_cols = ("loan_id", *ENTRY_ORDER)
    buckets = buckets or min(
        max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_BUCKET),
        MAX_BUCKETS,
    )
    with scratch_scope(spark), store.transaction() as txn:
        counts_by_loan = repayments.groupBy("loan_id").count()
        # On average, fewer than two loans per bucket can exceed this threshold, so their ids are safe to broadcast.
        skewed_keys = broadcast(
            stash(
                counts_by_loan.where(
                    col("count") > max(row_count / buckets / 2, MIN_LARGE_LOAN_ROWS)
                )
            )
        )
        ordinary_df = repayments.join(skewed_keys, "loan_id", "left_anti").select(
            REPAYMENTS.columns
        )
        skewed_df = repayments.join(skewed_keys, "loan_id", "left_semi").select(
            REPAYMENTS.columns
        )
        blocks = skewed_df.repartitionByRange(buckets, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        bucket_spec = BucketSpec("loan_id", buckets, sort_cols)
        writes = (
            lambda: txn.replace_bucketed(
                BOOKED_LOANS,
                landing.read(LOANS.name),
                bucket_spec._replace(order=LOANS.key),
            ),
            lambda: txn.replace_bucketed(ORDINARY, ordinary_df, bucket_spec),
            lambda: txn.replace(
                LARGE, blocks.withColumn("block", spark_partition_id())
            ),
        )
        map_concurrently(spark, lambda write: write(), writes)
    register_loan_book(store.state(), database)


def register_loan_book(snapshot: StoreSnapshot, database: str = BOOK_SCHEMA) -> None:
    """Register the loan book tables in the catalog, plus a ``repayments`` view that unions both repayment tables."""
    queries = {
        name: register_external_table(snapshot, name)
        for name in (BOOKED_LOANS, ORDINARY, LARGE)
    }
    queries["repayments"] = (
        f"{queries[ORDINARY]} UNION ALL SELECT * EXCEPT (block) FROM ({queries[LARGE]})"
    )
    swap_views(
        snapshot.spark,
        {ViewName(database, name): query for name, query in queries.items()},
    )


def statements(spark: SparkSession, database: str = BOOK_SCHEMA) -> DataFrame:
    """Return each repayment of a known loan with its ``entry_number`` and the running principal balance.

    Entries are ordered by payment time, with ties broken by id. Only completed repayments change the balance, which may
    go negative. Filtering on ``loan_id`` prunes the scan to that loan's bucket.
    """
    loans, ordinary_df, skewed_df = (
        spark.table(qualify_name(name, database))
        for name in (BOOKED_LOANS, ORDINARY, LARGE)
    )
    loans = loans.selectExpr(
        "loan_id",
        "customer_id",
        "0L AS entries_before",
        "principal_amount AS opening_balance",
    )
    paid_amount = when(col("status") == "completed", col("amount")).otherwise(0)

    prior_blocks_window = (
        Window.partitionBy("loan_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_balances = (
        skewed_df.groupBy("loan_id", "block")
        .agg(count("*").alias("entries"), F.sum(paid_amount).alias("paid"))
        .join(loans, "loan_id")
        .withColumn(
            "entries_before", zeroifnull(F.sum("entries").over(prior_blocks_window))
        )
        .withColumn(
            "opening_balance",
            col("opening_balance")
            - zeroifnull(F.sum("paid").over(prior_blocks_window)),
        )
    )

    def build_entries(
        repayments: DataFrame, opening_balances: DataFrame, *keys: str
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*ENTRY_ORDER)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return repayments.join(opening_balances, list(keys)).select(
            "repayment_id",
            "loan_id",
            "customer_id",
            (col("entries_before") + row_number().over(running_window)).alias(
                "entry_number"
            ),
            "paid_at",
            "amount",
            col("status").alias("repayment_status"),
            (col("opening_balance") - F.sum(paid_amount).over(running_window))
            .cast(TOTAL_TYPE)
            .alias("balance_after"),
        )

    return union_by_name(
        [
            build_entries(ordinary_df, loans, "loan_id"),
            build_entries(skewed_df, block_balances, "loan_id", "block"),
        ]
    )
