-- uses: loan_payments
SELECT branch_id, month_start_date, count(*) AS open_loan_count, sum(balance)::DECIMAL(24, 2) AS outstanding_amount
FROM (
    SELECT l.branch_id, m.first_day::DATE AS month_start_date, principal_amount - ifnull(sum(received), 0) AS balance
    FROM lending_loans l
    JOIN generate_series(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) m(first_day)
        ON l.disbursement_date <= last_day(m.first_day)
    LEFT JOIN loan_payments p ON p.loan_id = l.loan_id AND p.month_start_date <= m.first_day
    GROUP BY l.loan_id, l.branch_id, principal_amount, m.first_day
)
WHERE balance > 0
GROUP BY ALL
