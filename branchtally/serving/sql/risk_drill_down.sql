-- uses: top_risk_branch_months
SELECT
    row_rank, branch_id, t.month_start_date, claim_id, policy_id, product_type, claim_amount,
    count(*) AS times_counted, sum(claim_amount)::DECIMAL(24, 2) AS contributed_amount
FROM held_claims k
JOIN customer_360 ON insurance_policy_holder_id = policy_holder_id
JOIN top_risk_branch_months t ON t.branch_id = primary_branch_id AND t.month_start_date = k.month_start_date
GROUP BY ALL
