-- uses: apply_loan_changes
SELECT * EXCLUDE (last_change_id), NULL::TIMESTAMPTZ AS loaded_at
FROM apply_loan_changes
WHERE COLUMNS(['customer_id', 'branch_id', 'principal_amount', 'disbursement_date']) IS NOT NULL
