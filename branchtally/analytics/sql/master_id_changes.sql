-- uses: customer_360
SELECT
    source_system, source_id, loaded_at, lag(loaded_at) OVER loads AS previous_loaded_at,
    lag(master_customer_id) OVER loads AS old_master_id, master_customer_id AS new_master_id,
    lag(match_method) OVER loads AS old_match_method, match_method AS new_match_method
FROM (
    SELECT 'lending_core' AS source_system, lending_customer_id AS source_id, * FROM customer_360
    UNION ALL SELECT 'insurance_core', insurance_policy_holder_id, * FROM customer_360
)
WHERE source_id IS NOT NULL
WINDOW loads AS (PARTITION BY source_system, source_id ORDER BY loaded_at)
QUALIFY old_master_id <> new_master_id
