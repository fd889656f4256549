-- uses: landed_rows
WITH status_lists(table_name, statuses) AS (
    VALUES
        ('lending_loan_applications', ['pending', 'approved', 'rejected']),
        ('lending_loans', ['active', 'closed', 'defaulted']),
        ('lending_repayments', ['completed', 'failed']),
        ('insurance_policies', ['active', 'lapsed', 'cancelled']),
        ('insurance_claims', ['open', 'approved', 'denied', 'closed'])
)
SELECT table_name, 'status' AS column_name, record_id, loaded_at, 'unlisted_status' AS rule_name, status AS bad_value
FROM landed_rows JOIN status_lists USING (table_name)
WHERE NOT list_contains(statuses, status)
UNION ALL
SELECT table_name, column_name, record_id, loaded_at, 'negative_amount', found::VARCHAR
FROM (UNPIVOT landed_rows ON COLUMNS('amount') INTO NAME column_name VALUE found)
WHERE found < 0
UNION ALL
SELECT table_name, 'email', record_id, loaded_at, 'bad_email', email
FROM landed_rows
WHERE email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%' OR regexp_matches(email, '[ \t\n\v\f\r]')
