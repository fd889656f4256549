"""Approximate aggregates stay within their error bounds, and computed yields satisfy the present value equation."""

import math
from bisect import bisect_left, bisect_right

import pytest

from branchtally.analytics import queries as analytics
from branchtally.definitions import render_definition
from branchtally.quality.queries import feed_column_profile
from branchtally.sources.schemas import FEED_SPECS
from tests.comparison import run_sql
from tests.tables import collect_sorted_rows


@pytest.fixture(params=["awkward", "empty", "sample"])
def data_dir(request, awkward_dir, empty_dir, sample_root):
    return {
        "awkward": awkward_dir,
        "empty": empty_dir,
        "sample": str(sample_root / "sf0.1"),
    }[request.param]


def query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    completed_sql = f"SELECT * FROM ({render_definition('loan_payments')}) WHERE status = 'completed'"
    table = run_sql(
        f"WITH completed AS ({completed_sql}) {statement} ORDER BY ALL", data_dir
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_paying_customers(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT branch_id, grain, date_trunc(grain, paid_on)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM completed) GROUP BY ALL""",
        data_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(analytics.approx_paying_customers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:4] == expected[:4] and is_within_tolerance(
            actual[4], expected[4]
        )


def test_repayment_quantiles(spark, data_dir):
    exact_rows = query_exact_rows(
        "SELECT branch_id, year(paid_on), list_sort(list(amount)) FROM completed GROUP BY ALL",
        data_dir,
    )
    actual_rows = collect_sorted_rows(
        analytics.approx_repayment_quantiles(spark, data_dir)
    )
    for (branch_id, year, count, *estimates), (*key, amounts) in zip(
        actual_rows, exact_rows, strict=True
    ):
        assert [branch_id, year, count] == [*key, len(amounts)]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_column_profile(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{name}', '{column}', count(*), count(*) - count({column}),
        count(*) FILTER (trim({column}::VARCHAR, ' ') = ''), count(DISTINCT {column}) FROM {name}"""
        for name, spec in FEED_SPECS.items()
        for column in spec.columns
    )
    for actual, expected in zip(
        collect_sorted_rows(feed_column_profile(spark, data_dir)),
        query_exact_rows(counts_sql, data_dir),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and is_within_tolerance(
            actual[5], expected[5]
        )


def test_yield_discounts_payments_to_principal(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT loan_id, principal_amount, count(*), sum(amount), list(paid_on - l.disbursement_date), list(amount)
        FROM completed JOIN lending_loans l USING (loan_id)
        WHERE l.status IN ('closed', 'defaulted') AND principal_amount > 0 AND amount > 0
            AND paid_on > l.disbursement_date
        GROUP BY ALL""",
        data_dir,
    )
    actual_rows = collect_sorted_rows(analytics.realized_loan_yield(spark, data_dir))
    for (*totals, factor), (*expected, days, amounts) in zip(
        actual_rows, exact_rows, strict=True
    ):
        _, principal, _, repaid = totals
        assert totals == expected and (factor > 1) == (repaid > principal)
        present_value = math.fsum(
            float(amount) * math.exp(-day * math.log(factor))
            for day, amount in zip(days, amounts)
        )
        assert present_value == pytest.approx(float(principal), rel=1e-9)
