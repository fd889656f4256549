SELECT
    p.* EXCLUDE (status, loaded_at), p.status AS policy_status, count(claim_id) AS claim_count,
    sum(if(k.status = 'approved', claim_amount, 0))::DECIMAL(24, 2) AS approved_claim_amount,
    sum(if(k.status IN ('approved', 'denied', 'closed'), claim_amount, 0))::DECIMAL(24, 2) AS settled_claim_amount
FROM insurance_policies p LEFT JOIN insurance_claims k ON k.policy_id = p.policy_id
GROUP BY ALL
