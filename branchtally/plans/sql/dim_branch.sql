WITH starts AS (
    SELECT *, concat(branch_name, '|', city, '|', opened_at) AS state
    FROM lending_branches
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY branch_id ORDER BY loaded_at)
)
SELECT
    md5(concat(branch_id, '|', loaded_at AT TIME ZONE 'UTC', '+00')) AS branch_key,
    branch_id, branch_name, city, opened_at,
    'staging.lending_branches' AS record_source, 'lending_core' AS source_system,
    loaded_at AS valid_from_ts, lead(loaded_at) OVER history AS valid_to_ts, valid_to_ts IS NULL AS is_current,
    row_number() OVER history AS version_number
FROM starts
WINDOW history AS (PARTITION BY branch_id ORDER BY loaded_at)
