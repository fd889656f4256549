-- uses: held_claims, customer_360
SELECT primary_branch_id AS branch_id, month_start_date, sum(claim_amount)::DECIMAL(24, 2) AS claim_amount
FROM held_claims JOIN customer_360 ON insurance_policy_holder_id = policy_holder_id AND primary_branch_id IS NOT NULL
GROUP BY ALL
