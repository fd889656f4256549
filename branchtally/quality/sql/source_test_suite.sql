-- uses: landed_columns, invalid_value_records, orphan_records
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, 'not_null', column_name, null_count
    FROM landed_columns
    WHERE is_id
        OR column_name IN ('branch_name', 'city', 'phone_number', 'full_name', 'primary_branch_id', 'customer_id')
        OR column_name IN ('loan_id', 'policy_number', 'policy_holder_id', 'policy_id')
        OR table_name || '.' || column_name
            IN ('lending_loan_applications.status', 'lending_loans.status', 'lending_loans.branch_id')
    UNION ALL
    SELECT table_name, if(is_snapshot, 'unique_combination', 'unique'), column_name, repeats
    FROM landed_columns
    WHERE is_id OR column_name = 'policy_number'
    UNION ALL
    SELECT table_name, 'accepted_values', column_name, count(DISTINCT bad_value)
    FROM landed_columns LEFT JOIN invalid_value_records USING (table_name, column_name)
    WHERE column_name = 'status'
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'relationships', column_name, count(missing_id)
    FROM landed_columns LEFT JOIN orphan_records USING (table_name, column_name)
    WHERE suffix(column_name, '_id') AND column_name <> 'national_id' AND NOT is_id
    GROUP BY ALL
) tests(table_name, test_name, column_name, failures)
