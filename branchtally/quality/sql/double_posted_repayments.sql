SELECT
    loan_id, paid_at, amount, status, count(*) AS row_count, min(repayment_id) AS first_repayment_id,
    max(repayment_id) AS last_repayment_id, (sum(amount) - amount)::DECIMAL(24, 2) AS surplus_amount
FROM lending_repayments
GROUP BY 1, 2, 3, 4
HAVING row_count > 1
