-- uses: fact_disbursement, fact_repayment, fact_policy, fact_claim
SELECT 'fact_disbursement' AS fact, count(*) AS row_count FROM fact_disbursement
UNION ALL SELECT 'fact_repayment', count(*) FROM fact_repayment
UNION ALL SELECT 'fact_policy', count(*) FROM fact_policy
UNION ALL SELECT 'fact_claim', count(*) FROM fact_claim
