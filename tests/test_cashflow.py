from branchtally.clock import DEFAULT_RUN_DATE
from branchtally.plans.rollups import cashflow_in_day_ranges, daily_loan_cashflow
from branchtally.plans.warehouse import Warehouse
from tests.plans import get_shuffle_row_counts
from tests.tables import loan, repayment, collect_sorted_rows, settings


def test_range_partitioned_cashflow_matches_daily_rollup_with_duplicate_loans(awkward):
    warehouse = Warehouse(awkward, DEFAULT_RUN_DATE)
    inputs = warehouse.repayments, warehouse.loans.union(
        warehouse.loans.where("loan_id % 3 = 0")
    )
    actual_df = cashflow_in_day_ranges(*inputs)
    expected_df = daily_loan_cashflow(*inputs)
    assert (
        actual_df.dtypes == expected_df.dtypes
        and collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
    )


def test_sorted_cashflow_shuffles_payments_only_twice(spark, folder_of):
    payments = [repayment(i, loan_id=i % 10) for i in range(300)]
    landing = folder_of(
        lending_loans=[loan(i) for i in range(10)], lending_repayments=payments
    )
    warehouse = Warehouse(landing, DEFAULT_RUN_DATE)
    daily_payments_df = warehouse.repayments.drop("paid_at").selectExpr(
        "*", "timestamp_seconds(repayment_id * 86400) AS paid_at"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_row_counts = get_shuffle_row_counts(
            cashflow_in_day_ranges(daily_payments_df, warehouse.loans).sort(
                "cashflow_date", "loan_id"
            )
        )
    assert [row_count for row_count in shuffle_row_counts if row_count > 10] == [
        300,
        300,
    ]
