-- uses: fact_disbursement
SELECT
    branch_id, month_start_date, sum(loan_disbursement_amount)::DECIMAL(24, 2) AS loan_disbursement_amount,
    count(*) AS number_of_loans
FROM fact_disbursement JOIN calendar ON day_key = disbursement_date_key
GROUP BY ALL
