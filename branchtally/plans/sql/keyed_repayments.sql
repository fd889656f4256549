-- Every repayment with its loan's branch, its calendar key and the versions in force, null where there is none.
-- uses: calendar, dim_branch, dim_customer
SELECT r.*, l.branch_id, d.day_key, b.branch_key, c.customer_key
FROM lending_repayments r
LEFT JOIN lending_loans l ON l.loan_id = r.loan_id
LEFT JOIN calendar d ON d.day = (r.paid_at AT TIME ZONE 'UTC')::DATE
ASOF LEFT JOIN dim_branch b ON b.branch_id = l.branch_id AND r.paid_at >= b.valid_from_ts
ASOF LEFT JOIN dim_customer c ON c.lending_customer_id = l.customer_id AND r.paid_at >= c.valid_from_ts
