-- Customers and holders in one list, with the normalized name.
SELECT *, trim(regexp_replace(upper(full_name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name
FROM (
    SELECT 'lending_core' AS system, customer_id AS id, * EXCLUDE (customer_id) FROM lending_customers
    UNION ALL BY NAME
    SELECT 'insurance_core' AS system, policy_holder_id AS id, * EXCLUDE (policy_holder_id)
    FROM insurance_policy_holders
)
