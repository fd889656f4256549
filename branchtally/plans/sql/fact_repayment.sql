-- uses: keyed_repayments
SELECT
    repayment_id, day_key AS payment_date_key, branch_key, customer_key, loan_id, branch_id, paid_at,
    amount AS repayment_amount, status AS repayment_status,
    'staging.lending_repayments' AS record_source, 'lending_core' AS source_system
FROM keyed_repayments
WHERE day_key IS NOT NULL AND branch_key IS NOT NULL AND customer_key IS NOT NULL
