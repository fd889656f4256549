-- Every declared landing column, with its nulls, its repeated values and the length limit that it has.
-- In a snapshot table, values repeat only within one load.
-- uses: landed_rows
WITH tables(table_name, is_snapshot, names) AS (
    VALUES
        ('lending_branches', TRUE, 'branch_id branch_name city opened_at'),
        ('lending_customers', TRUE,
            'customer_id national_id phone_number full_name email primary_branch_id created_at'),
        ('insurance_policy_holders', TRUE, 'policy_holder_id national_id phone_number full_name email created_at'),
        ('lending_loan_applications', FALSE, 'application_id customer_id branch_id amount_requested status applied_at'),
        ('lending_loans', FALSE,
            'loan_id application_id customer_id branch_id principal_amount status disbursement_date created_at'),
        ('lending_repayments', FALSE, 'repayment_id loan_id amount paid_at status'),
        ('insurance_policies', FALSE, 'policy_id policy_holder_id policy_number product_type premium_amount '
            || 'coverage_start_date coverage_end_date status'),
        ('insurance_claims', FALSE, 'claim_id policy_id claim_amount status filed_at settled_at')
), declared AS (
    SELECT
        table_name, is_snapshot, split_part(names, ' ', 1) AS own_id,
        unnest(split(names || ' loaded_at', ' ')) AS column_name
    FROM tables
), cells AS (
    SELECT table_name, column_name, cell, if(is_snapshot, stamp, NULL) AS within, count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR, loaded_at AS stamp FROM landed_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, stamp))))
    JOIN declared USING (table_name, column_name)
    GROUP BY ALL
), limits(column_name, longest) AS (
    VALUES
        ('branch_name', 120), ('city', 100), ('national_id', 32), ('phone_number', 32), ('full_name', 200),
        ('email', 200), ('status', 32), ('policy_number', 64), ('product_type', 64)
)
SELECT
    table_name, column_name, is_snapshot, longest, column_name = own_id AS is_id,
    column_name NOT IN ('national_id', 'email', 'settled_at', 'application_id') OR column_name = own_id AS is_required,
    ifnull(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) FILTER (copies > 1) AS repeats,
    ifnull(sum(copies) FILTER (length(cell) > longest), 0)::BIGINT AS too_long
FROM declared LEFT JOIN cells USING (table_name, column_name) LEFT JOIN limits USING (column_name)
GROUP BY ALL
