-- The repayments of known loans, with the loan's details, the day and month paid, and the amount if completed.
SELECT
    r.*, l.customer_id, l.branch_id, l.disbursement_date, (paid_at AT TIME ZONE 'UTC')::DATE AS paid_on,
    date_trunc('month', paid_on)::DATE AS month_start_date, if(r.status = 'completed', amount, 0) AS received
FROM lending_repayments r JOIN lending_loans l USING (loan_id)
