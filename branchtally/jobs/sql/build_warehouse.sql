-- uses: identity_resolution, daily_loan_cashflow, policy_claim_summary, fact_row_counts, branch_monthly_performance
SELECT 'staging' AS layer, 'stg_lending_branches' AS model, count(*) AS row_count FROM lending_branches
UNION ALL SELECT 'staging', 'stg_lending_customers', count(*) FROM lending_customers
UNION ALL SELECT 'staging', 'stg_insurance_policy_holders', count(*) FROM insurance_policy_holders
UNION ALL SELECT 'staging', 'stg_lending_loan_applications', count(*) FROM lending_loan_applications
UNION ALL SELECT 'staging', 'stg_lending_loans', count(*) FROM lending_loans
UNION ALL SELECT 'staging', 'stg_lending_repayments', count(*) FROM lending_repayments
UNION ALL SELECT 'staging', 'stg_insurance_policies', count(*) FROM insurance_policies
UNION ALL SELECT 'staging', 'stg_insurance_claims', count(*) FROM insurance_claims
UNION ALL SELECT 'intermediate', 'identity_resolution', count(*) FROM identity_resolution
UNION ALL SELECT 'intermediate', 'customer_360', count(*) FROM customer_360
UNION ALL SELECT 'intermediate', 'daily_loan_cashflow', count(*) FROM daily_loan_cashflow
UNION ALL SELECT 'intermediate', 'policy_claim_summary', count(*) FROM policy_claim_summary
UNION ALL SELECT 'marts', 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'marts', 'dim_branch', count(*) FROM dim_branch
UNION ALL SELECT 'marts', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'marts', fact, row_count FROM fact_row_counts
UNION ALL SELECT 'marts', 'branch_monthly_performance', count(*) FROM branch_monthly_performance
