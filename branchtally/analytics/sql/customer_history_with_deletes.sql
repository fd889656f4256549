-- uses: customer_snapshot_diff
WITH turns AS (
    SELECT
        customer_id, loaded_at, lead(loaded_at) OVER loads AS valid_to_ts,
        CASE lead(change_type) OVER loads WHEN 'update' THEN 'changed' WHEN 'delete' THEN 'deleted' END AS end_reason
    FROM customer_snapshot_diff
    WHERE changed_columns IS DISTINCT FROM 'created_at'
    WINDOW loads AS (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT
    customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at) AS version_number,
    national_id, phone_number, full_name, email, primary_branch_id, loaded_at AS valid_from_ts, valid_to_ts, end_reason
FROM turns JOIN lending_customers USING (customer_id, loaded_at)
