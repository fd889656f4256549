-- uses: held_claims, customer_360
SELECT
    primary_branch_id AS branch_id, month_start_date, count(*) AS claim_count,
    sum(claim_amount)::DECIMAL(24, 2) AS claim_amount
FROM (
    SELECT k.month_start_date, k.claim_amount, c.primary_branch_id
    FROM held_claims k JOIN customer_360 c ON c.insurance_policy_holder_id = k.policy_holder_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id ORDER BY if(c.loaded_at <= filed_at, c.loaded_at, NULL) DESC NULLS LAST, c.loaded_at
    )
)
WHERE primary_branch_id IS NOT NULL
GROUP BY ALL
