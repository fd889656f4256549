-- uses: customer_360
SELECT
    master_customer_id, lending_customer_id, insurance_policy_holder_id, match_method, loaded_at,
    national_id, phone_number, normalized_full_name
FROM customer_360
