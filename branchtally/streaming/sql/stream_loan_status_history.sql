WITH starts AS (
    SELECT *
    FROM (
        SELECT DISTINCT loan_id, change_id, committed_at, is_deleted, if(is_deleted, NULL, status) AS status
        FROM loan_changes
    )
    WINDOW log AS (PARTITION BY loan_id ORDER BY change_id)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER log OR status IS DISTINCT FROM lag(status) OVER log
)
SELECT
    loan_id, row_number() OVER log AS version_number, is_deleted, status, change_id AS first_change_id,
    committed_at AS valid_from_ts, lead(committed_at) OVER log AS valid_to_ts
FROM starts
WINDOW log AS (PARTITION BY loan_id ORDER BY change_id)
