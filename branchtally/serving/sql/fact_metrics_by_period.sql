-- uses: fact_rows
SELECT
    grain, date_trunc(grain, day)::DATE AS period_start,
    sum(amount) FILTER (fact = 'fact_disbursement')::DECIMAL(24, 2) AS fct_total_loan_disbursement_amount,
    sum(amount) FILTER (fact = 'fact_repayment')::DECIMAL(24, 2) AS fct_total_repayment_amount,
    sum(amount) FILTER (fact = 'fact_policy')::DECIMAL(24, 2) AS fct_total_premium_amount,
    sum(amount) FILTER (fact = 'fact_claim')::DECIMAL(24, 2) AS fct_total_claim_amount
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM fact_rows)
GROUP BY 1, 2
