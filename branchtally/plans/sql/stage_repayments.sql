SELECT
    * EXCLUDE (loaded_at) RENAME (status AS repayment_status),
    'staging.lending_repayments' AS record_source, 'lending_core' AS source_system, loaded_at
FROM lending_repayments
