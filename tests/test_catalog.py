"""Tests for catalog registration: single-scan reads, partition pruning and atomic view swaps."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from branchtally.jobs.model_catalog import register_models
from branchtally.operators.merge import upsert
from branchtally.sources import catalog
from branchtally.sources.catalog import (
    STORAGE_SCHEMA,
    ViewName,
    register_external_table,
    swap_views,
)
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.schemas import LOANS
from tests.plans import get_scan_metric
from tests.tables import create_df, loan, repayment, collect_sorted_rows


def named(store, table: str):
    swap_views(
        store.spark,
        {ViewName("named", table): register_external_table(store.state(), table)},
    )
    return store.spark.newSession().table(f"named.{table}")


def count_storage_tables(spark, table: str) -> int:
    return spark.sql(f"SHOW TABLES IN {STORAGE_SCHEMA} LIKE '{table}_*'").count()


def test_multi_file_table_uses_single_scan_after_upsert(spark, store):
    with store.transaction() as txn:
        txn.replace("merged", spark.range(0, 640, 1, 64).withColumn("value", lit("x")))
        upsert(
            txn, "merged", create_df(spark, "id long, value string", [(5, "y")]), ["id"]
        )
    df = named(store, "merged")
    assert get_scan_metric(df, "numFiles") == 64
    assert collect_sorted_rows(df) == [
        (row_id, "y" if row_id == 5 else "x") for row_id in range(640)
    ]


def test_scan_of_adopted_file_skips_sibling_tables(folder_of, store):
    source = folder_of(lending_loans=[loan(1)], lending_repayments=[repayment(1)])
    with store.transaction() as txn:
        txn.adopt("adopted", source.paths(LOANS.name), LOANS.schema)
        txn.append("adopted", folder_of(lending_loans=[loan(2)]).read(LOANS.name))
    df = named(store, "adopted")
    assert df.columns == LOANS.columns and collect_sorted_rows(df, "loan_id") == [
        (1,),
        (2,),
    ]
    assert get_scan_metric(df, "numFiles") == 2 and df.count() == 2


def test_registers_partitioned_parquet_directory(spark, folder_of, tmp_path):
    loans_df = folder_of(lending_loans=[loan(1), loan(2, branch_id=2)]).read(LOANS.name)
    loans_df.write.partitionBy("branch_id").parquet(f"{tmp_path}/{LOANS.name}.parquet")
    query = register_external_table(
        ParquetTableSource(spark, str(tmp_path)), LOANS.name
    )
    assert collect_sorted_rows(spark.sql(query), *LOANS.columns) == collect_sorted_rows(
        loans_df
    )


def test_month_filter_prunes_partitions_across_multiple_writes(spark, store):
    def create_monthly_df(value: str, *months: int):
        return create_df(
            spark,
            "value string, month date",
            [(value, date(2026, month, 1)) for month in months],
        )

    with store.transaction() as txn:
        txn.replace("monthly", create_monthly_df("old", 1, 2, 3, 4), ["month"])
        txn.replace_partitions(
            "monthly",
            create_monthly_df("new", 2),
            "month",
            ["2026-02-01", "2026-04-01"],
        )
    assert collect_sorted_rows(named(store, "monthly"), "value") == [
        ("new",),
        ("old",),
        ("old",),
    ]
    recent_df = spark.newSession().sql(
        "SELECT value FROM named.monthly WHERE month >= DATE '2026-02-01'"
    )
    assert get_scan_metric(recent_df, "numPartitions") == 2 and collect_sorted_rows(
        recent_df
    ) == [("new",), ("old",)]


def test_swap_rolls_back_on_failure_and_drops_stale_tables_on_success(spark, store):
    def write_and_register(value: str) -> str:
        with store.transaction() as txn:
            txn.replace("switched", create_df(spark, "value string", [(value,)]))
        return register_external_table(store.state(), "switched")

    first_view, second_view, invalid_view = (
        ViewName("named", name) for name in ("first", "second", "broken")
    )
    swap_views(spark, {first_view: write_and_register("old")})
    old_df = store.read("switched")
    with pytest.raises(AnalysisException):
        swap_views(
            spark,
            {
                first_view: write_and_register("new"),
                second_view: "SELECT 1 AS one",
                invalid_view: "SELECT no_such_column",
            },
        )
    assert collect_sorted_rows(spark.table("named.first")) == [
        ("old",)
    ] and not spark.catalog.tableExists("named.second")
    assert count_storage_tables(spark, "switched") == 1

    swap_views(spark, {first_view: write_and_register("newer")})
    assert collect_sorted_rows(spark.table("named.first")) == [
        ("newer",)
    ] and collect_sorted_rows(old_df) == [("old",)]
    assert count_storage_tables(spark, "switched") == 1


@pytest.mark.parametrize(
    "changes_made, shown", [(1, "old"), (2, "old"), (3, "old"), (4, "new"), (5, "new")]
)
def test_swap_is_atomic_when_process_crashes(spark, monkeypatch, changes_made, shown):
    views = [ViewName("killed", name) for name in ("left", "right")]
    call_counter = count()
    original_create_view = catalog.create_view

    def swap_to(value: str) -> None:
        swap_views(spark, dict.fromkeys(views, f"SELECT '{value}' AS value"))

    def create_view_until_crash(*args) -> None:
        """Simulate a killed process: every call past the limit fails, including rollback calls."""
        if next(call_counter) >= changes_made:
            raise SystemExit
        original_create_view(*args)

    swap_to("old")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(catalog, "create_view", create_view_until_crash)
        swap_to("new")
    assert [
        collect_sorted_rows(spark.newSession().table(view.in_sql)) for view in views
    ] == [[(shown,)]] * 2
    swap_to("newer")
    assert [catalog._get_view_definition(spark, view) for view in views] == [
        "SELECT 'newer' AS value"
    ] * 2


def test_swap_handles_schema_changes_and_unreadable_views_and_drops_control_view(spark):
    same_schema_a, same_schema_b, changed_schema, unreadable = (
        ViewName("mixed", name) for name in "abcd"
    )
    catalog.create_view(spark, "gone", "SELECT 1 AS n", STORAGE_SCHEMA)
    old_queries = dict.fromkeys(
        (same_schema_a, same_schema_b, changed_schema), "SELECT 1 AS n"
    )
    swap_views(
        spark, old_queries | {unreadable: f"SELECT n FROM {STORAGE_SCHEMA}.gone"}
    )
    spark.sql(f"DROP VIEW {STORAGE_SCHEMA}.gone")
    control_view_count = count_storage_tables(spark, "_lever")
    new_queries = dict.fromkeys(
        (same_schema_a, same_schema_b, unreadable), "SELECT 2 AS n"
    )
    swap_views(spark, new_queries | {changed_schema: "SELECT 'two' AS word, 2 AS n"})
    assert [
        collect_sorted_rows(spark.table(view.in_sql))
        for view in (*new_queries, changed_schema)
    ] == [[(2,)]] * 3 + [[("two", 2)]]
    assert count_storage_tables(spark, "_lever") == control_view_count


def test_both_fact_views_update_when_table_becomes_unpartitioned(
    spark, folder_of, store
):
    partitioned_df = create_df(
        spark,
        "filed_date_key int, month_start_date date",
        [(20260105, date(2026, 1, 1))],
    )
    unpartitioned_df = create_df(spark, "filed_date_key int", [(20260331,)])
    for df, partition_columns in (
        (partitioned_df, ["month_start_date"]),
        (unpartitioned_df, []),
    ):
        with store.transaction() as txn:
            txn.replace("fact_claim", df, partition_columns)
        register_models(folder_of(), store.state(), ["fact_claim"])
    assert collect_sorted_rows(spark.table("marts.fact_claim")) == [(20260331,)]
    assert collect_sorted_rows(spark.table("by_month.fact_claim")) == [
        (20260331, date(2026, 3, 1))
    ]
