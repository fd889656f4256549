-- uses: dim_customer
SELECT
    source_system, source_id, customer_key, valid_from_ts, valid_to_ts,
    lead(valid_from_ts) OVER (PARTITION BY source_system, source_id ORDER BY valid_from_ts) AS next_valid_from_ts,
    if(valid_to_ts IS NULL, 'open_ended', 'overlap') AS conflict_type
FROM (
    SELECT 'lending_core' AS source_system, lending_customer_id AS source_id, * FROM dim_customer
    UNION ALL SELECT 'insurance_core', insurance_policy_holder_id, * FROM dim_customer
)
WHERE source_id IS NOT NULL
QUALIFY ifnull(valid_to_ts, 'infinity') > next_valid_from_ts
