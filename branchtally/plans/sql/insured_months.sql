-- Each active policy in each month that it covers, found day by day, under every master and branch of its holder.
-- uses: calendar, customer_360
SELECT DISTINCT policy_id, master_customer_id, primary_branch_id AS branch_id, month_start_date
FROM (
    SELECT DISTINCT policy_id, policy_holder_id, month_start_date
    FROM insurance_policies JOIN calendar ON day BETWEEN coverage_start_date AND coverage_end_date
    WHERE status = 'active'
)
JOIN customer_360 ON insurance_policy_holder_id = policy_holder_id AND primary_branch_id IS NOT NULL
