-- uses: daily_loan_cashflow
WITH
loans AS (
    SELECT loan_id, principal_amount, disbursement_date, coalesce(a.status, 'unknown') AS application_status
    FROM lending_loans LEFT JOIN lending_loan_applications a USING (application_id)
),
lent AS (
    SELECT
        date_trunc('quarter', disbursement_date)::DATE AS quarter_start_date, application_status,
        sum(principal_amount)::DECIMAL(24, 2) AS lent_amount, count(*) AS loan_count
    FROM loans
    GROUP BY ALL
),
collected AS (
    SELECT
        date_trunc('quarter', cashflow_date)::DATE AS quarter_start_date, application_status,
        sum(repayment_amount_completed)::DECIMAL(24, 2) AS collected_amount
    FROM daily_loan_cashflow JOIN loans USING (loan_id)
    GROUP BY ALL
)
SELECT *, collected_amount::DOUBLE / nullif(lent_amount, 0)::DOUBLE AS collection_ratio
FROM lent FULL JOIN collected USING (quarter_start_date, application_status)
