-- The default request: quarterly lending to matched customers, by city.
-- uses: fact_rows
SELECT
    date_trunc('quarter', day)::DATE AS period_start, city AS branch__city, match_method AS customer__match_method,
    sum(amount) FILTER (fact = 'fact_disbursement')::DECIMAL(24, 2) AS fct_total_loan_disbursement_amount,
    sum(amount) FILTER (fact = 'fact_repayment')::DECIMAL(24, 2) AS fct_total_repayment_amount,
    fct_total_repayment_amount / nullif(fct_total_loan_disbursement_amount, 0) AS fct_repayment_to_disbursement_ratio
FROM fact_rows JOIN dim_customer USING (customer_key) JOIN dim_branch USING (branch_key)
WHERE match_method IN ('national_id', 'phone_and_name')
GROUP BY 1, 2, 3
