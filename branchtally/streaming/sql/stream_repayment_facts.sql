-- uses: calendar, dim_branch, dim_customer
SELECT DISTINCT
    event_id, repayment_id, day_key AS payment_date_key, branch_key, customer_key, e.loan_id, l.branch_id, paid_at,
    amount AS repayment_amount, e.status AS repayment_status
FROM repayment_events e
JOIN lending_loans l ON l.loan_id = e.loan_id
JOIN calendar ON day = (paid_at AT TIME ZONE 'UTC')::DATE
ASOF JOIN dim_branch b ON b.branch_id = l.branch_id AND paid_at >= b.valid_from_ts
ASOF JOIN dim_customer c ON c.lending_customer_id = l.customer_id AND paid_at >= c.valid_from_ts
