-- uses: loan_payments
SELECT
    loan_id, customer_id AS lending_customer_id, branch_id, paid_on AS cashflow_date,
    sum(received)::DECIMAL(24, 2) AS repayment_amount_completed, sum(amount)::DECIMAL(24, 2) AS repayment_amount_all,
    count(*) AS repayment_event_count
FROM loan_payments
GROUP BY ALL
