SELECT
    customer_id AS lending_customer_id, national_id, phone_number, full_name,
    trim(regexp_replace(upper(full_name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS normalized_full_name,
    email, primary_branch_id, created_at,
    'staging.lending_customers' AS record_source, 'lending_core' AS source_system, loaded_at
FROM lending_customers
