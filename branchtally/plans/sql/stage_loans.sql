SELECT
    * EXCLUDE (loaded_at) RENAME (customer_id AS lending_customer_id, status AS loan_status),
    'staging.lending_loans' AS record_source, 'lending_core' AS source_system, loaded_at
FROM lending_loans
