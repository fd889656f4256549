-- uses: loan_payments
SELECT
    branch_id, month_start_date, count(*) FILTER (is_added) AS added_rows,
    sum(received) FILTER (is_added)::DECIMAL(24, 2) AS added_amount,
    sum(received) FILTER (NOT is_added)::DECIMAL(24, 2) AS previous_amount,
    sum(received)::DECIMAL(24, 2) AS repayment_amount, month_start_date < DATE '2026-04-01' AS is_restated
FROM (SELECT *, loaded_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS is_added FROM loan_payments)
GROUP BY 1, 2
HAVING added_rows > 0
