-- uses: fact_repayment, fact_disbursement
SELECT
    city, match_method, ifnull(loan_status, 'unknown') AS loan_status,
    isodow(paid_at AT TIME ZONE 'UTC') > 5 AS is_weekend,
    sum(repayment_amount)::DECIMAL(24, 2) AS fct_total_repayment_amount, count(*) AS repayment_count
FROM fact_repayment
JOIN dim_branch USING (branch_key)
JOIN dim_customer USING (customer_key)
LEFT JOIN fact_disbursement USING (loan_id)
GROUP BY 1, 2, 3, 4
