SELECT
    * EXCLUDE (loaded_at) RENAME (customer_id AS lending_customer_id, status AS application_status),
    'staging.lending_loan_applications' AS record_source, 'lending_core' AS source_system, loaded_at
FROM lending_loan_applications
