-- uses: customer_360
WITH starts AS (
    SELECT *, concat(
        match_method, '|', national_id, '|', phone_number, '|', normalized_full_name, '|', primary_branch_id, '|',
        lending_full_name, '|', insurance_full_name, '|', lending_email, '|', insurance_email
    ) AS state
    FROM customer_360
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY master_customer_id ORDER BY loaded_at)
)
SELECT
    md5(concat(master_customer_id, '|', loaded_at AT TIME ZONE 'UTC', '+00')) AS customer_key,
    * EXCLUDE (state, loaded_at),
    loaded_at AS valid_from_ts, lead(loaded_at) OVER history AS valid_to_ts, valid_to_ts IS NULL AS is_current,
    row_number() OVER history AS version_number
FROM starts
WINDOW history AS (PARTITION BY master_customer_id ORDER BY loaded_at)
