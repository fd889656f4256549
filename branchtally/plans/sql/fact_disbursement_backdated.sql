-- uses: keyed_loans
SELECT
    loan_id, day_key AS disbursement_date_key,
    ifnull(l.branch_key, b.earliest) AS branch_key, ifnull(l.customer_key, c.earliest) AS customer_key,
    branch_id, disbursement_date, principal_amount AS loan_disbursement_amount, status AS loan_status,
    l.branch_key IS NULL OR l.customer_key IS NULL AS is_backdated
FROM keyed_loans l
JOIN (SELECT branch_id, arg_min(branch_key, valid_from_ts) AS earliest FROM dim_branch GROUP BY 1) b USING (branch_id)
JOIN (
    SELECT lending_customer_id AS customer_id, arg_min(customer_key, valid_from_ts) AS earliest
    FROM dim_customer GROUP BY 1
) c USING (customer_id)
WHERE day_key IS NOT NULL
