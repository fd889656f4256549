-- Every landed row, with its id, status and amount under common names.
SELECT 'lending_branches' AS table_name, branch_id AS record_id, * FROM lending_branches
UNION ALL BY NAME
SELECT 'lending_customers' AS table_name, customer_id AS record_id, * FROM lending_customers
UNION ALL BY NAME
SELECT 'insurance_policy_holders' AS table_name, policy_holder_id AS record_id, * FROM insurance_policy_holders
UNION ALL BY NAME
SELECT 'lending_loan_applications' AS table_name, application_id AS record_id, amount_requested AS money, *
FROM lending_loan_applications
UNION ALL BY NAME
SELECT 'lending_loans' AS table_name, loan_id AS record_id, principal_amount AS money, * FROM lending_loans
UNION ALL BY NAME
SELECT 'lending_repayments' AS table_name, repayment_id AS record_id, amount AS money, * FROM lending_repayments
UNION ALL BY NAME
SELECT 'insurance_policies' AS table_name, policy_id AS record_id, premium_amount AS money, * FROM insurance_policies
UNION ALL BY NAME
SELECT 'insurance_claims' AS table_name, claim_id AS record_id, claim_amount AS money, * FROM insurance_claims
