SELECT
    loan_id, application_id, customer_id, branch_id, principal_amount, status, disbursement_date, created_at,
    change_id AS last_change_id
FROM (FROM lending_loans UNION ALL BY NAME FROM loan_changes)
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY change_id DESC NULLS LAST) = 1 AND is_deleted IS NOT TRUE
