-- The four facts in one list, with each row's day and amount.
-- uses: fact_disbursement, fact_repayment, fact_policy, fact_claim
SELECT *, strptime(day_key::VARCHAR, '%Y%m%d')::DATE AS day
FROM (
    SELECT 'fact_disbursement', disbursement_date_key, customer_key, branch_key, loan_disbursement_amount
    FROM fact_disbursement
    UNION ALL SELECT 'fact_repayment', payment_date_key, customer_key, branch_key, repayment_amount FROM fact_repayment
    UNION ALL SELECT 'fact_policy', coverage_start_date_key, customer_key, NULL, premium_amount FROM fact_policy
    UNION ALL SELECT 'fact_claim', filed_date_key, customer_key, NULL, claim_amount FROM fact_claim
) facts(fact, day_key, customer_key, branch_key, amount)
