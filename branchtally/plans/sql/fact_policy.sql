-- uses: calendar, dim_customer
SELECT
    policy_id, starts.day_key AS coverage_start_date_key, ends.day_key AS coverage_end_date_key, c.customer_key,
    policy_holder_id, policy_number, product_type, premium_amount, coverage_start_date, coverage_end_date,
    status AS policy_status, 'staging.insurance_policies' AS record_source, 'insurance_core' AS source_system
FROM (SELECT *, coverage_start_date::TIMESTAMP AT TIME ZONE 'UTC' AS happened_at FROM insurance_policies) p
JOIN calendar starts ON starts.day = coverage_start_date
JOIN calendar ends ON ends.day = coverage_end_date
ASOF LEFT JOIN dim_customer c ON c.insurance_policy_holder_id = p.policy_holder_id AND p.happened_at >= c.valid_from_ts
