-- uses: fact_rows
SELECT
    master_customer_id, year(day)::INTEGER AS year_number,
    sum(amount) FILTER (fact = 'fact_repayment')::DECIMAL(24, 2) AS fct_total_repayment_amount,
    sum(amount) FILTER (fact = 'fact_disbursement')::DECIMAL(24, 2) AS fct_total_loan_disbursement_amount,
    fct_total_repayment_amount / nullif(fct_total_loan_disbursement_amount, 0) AS fct_repayment_to_disbursement_ratio
FROM fact_rows JOIN dim_customer USING (customer_key)
WHERE fact IN ('fact_repayment', 'fact_disbursement')
GROUP BY 1, 2
