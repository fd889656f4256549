-- uses: dim_customer
SELECT customer_key, lending_customer_id, insurance_policy_holder_id, match_method, valid_from_ts, is_current
FROM dim_customer
WHERE match_method NOT LIKE 'unmatched%'
