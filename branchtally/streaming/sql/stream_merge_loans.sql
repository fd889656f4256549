SELECT DISTINCT ON (loan_id)
    loan_id, application_id, customer_id, branch_id, principal_amount, status, disbursement_date, created_at,
    loaded_at, change_id, is_deleted IS TRUE AS is_deleted
FROM (FROM lending_loans UNION ALL BY NAME FROM loan_changes)
ORDER BY loaded_at DESC, change_id DESC NULLS LAST
