WITH merged AS (
    SELECT DISTINCT *
    FROM loan_changes
    WHERE change_id IN (SELECT max(change_id) FROM loan_changes WHERE NOT is_deleted GROUP BY loan_id)
        AND loaded_at > (SELECT ifnull(max(loaded_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM lending_loans)
)
SELECT
    loan_id, application_id, customer_id AS lending_customer_id, branch_id, principal_amount, status AS loan_status,
    disbursement_date, created_at, 'staging.lending_loans' AS record_source, 'lending_core' AS source_system, loaded_at
FROM (FROM merged UNION ALL BY NAME FROM lending_loans ANTI JOIN merged USING (loan_id))
