-- uses: landed_rows
WITH pointers AS (
    UNPIVOT (
        SELECT
            table_name, record_id, loaded_at, primary_branch_id, branch_id, customer_id, application_id, loan_id,
            policy_holder_id, policy_id
        FROM landed_rows
    ) ON COLUMNS(* EXCLUDE (table_name, record_id, loaded_at)) INTO NAME column_name VALUE missing_id
), parents(column_name, parent) AS (
    VALUES
        ('primary_branch_id', 'lending_branches'), ('branch_id', 'lending_branches'),
        ('customer_id', 'lending_customers'), ('application_id', 'lending_loan_applications'),
        ('loan_id', 'lending_loans'), ('policy_holder_id', 'insurance_policy_holders'),
        ('policy_id', 'insurance_policies')
)
SELECT p.table_name, column_name, p.record_id, p.loaded_at, missing_id
FROM pointers p
JOIN parents USING (column_name)
ANTI JOIN landed_rows found ON found.table_name = parent AND found.record_id = missing_id
