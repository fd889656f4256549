-- The customers that the propensity is given for, without the propensity.
-- uses: current_people
SELECT
    c.customer_id,
    EXISTS (FROM insurance_policies WHERE policy_holder_id = insurance_policy_holder_id AND status = 'active')
        AS is_insured,
    day(c.created_at AT TIME ZONE 'UTC') >= 22 AS is_holdout,
    (SELECT ifnull(avg(amount_requested), 0) FROM lending_loan_applications a WHERE a.customer_id = c.customer_id)
        AS mean_requested
FROM current_people p JOIN lending_customers c ON c.customer_id = p.lending_customer_id AND c.loaded_at = p.loaded_at
