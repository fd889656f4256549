-- uses: dim_customer
SELECT
    customer_key, master_customer_id, lending_customer_id, insurance_policy_holder_id, match_method, primary_branch_id,
    valid_from_ts, valid_to_ts, is_current, version_number,
    CASE (SELECT max(loaded_at) FROM people)
        WHEN valid_from_ts THEN 'opened' WHEN valid_to_ts THEN 'closed' ELSE 'untouched'
    END AS merge_action
FROM dim_customer
