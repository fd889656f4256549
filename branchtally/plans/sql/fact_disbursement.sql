-- uses: keyed_loans
SELECT
    loan_id, day_key AS disbursement_date_key, branch_key, customer_key, branch_id, disbursement_date,
    principal_amount AS loan_disbursement_amount, status AS loan_status,
    'staging.lending_loans' AS record_source, 'lending_core' AS source_system
FROM keyed_loans
WHERE day_key IS NOT NULL AND branch_key IS NOT NULL AND customer_key IS NOT NULL
