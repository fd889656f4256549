-- Every loan with its calendar key and the versions in force, null where there is none.
-- uses: calendar, dim_branch, dim_customer
SELECT l.*, d.day_key, b.branch_key, c.customer_key
FROM (SELECT *, disbursement_date::TIMESTAMP AT TIME ZONE 'UTC' AS happened_at FROM lending_loans) l
LEFT JOIN calendar d ON d.day = l.disbursement_date
ASOF LEFT JOIN dim_branch b ON b.branch_id = l.branch_id AND l.happened_at >= b.valid_from_ts
ASOF LEFT JOIN dim_customer c ON c.lending_customer_id = l.customer_id AND l.happened_at >= c.valid_from_ts
