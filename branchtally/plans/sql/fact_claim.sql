-- uses: calendar, dim_customer, held_claims
SELECT
    claim_id, day_key AS filed_date_key, policy_id, c.customer_key, claim_amount, status AS claim_status,
    filed_at, settled_at, 'staging.insurance_claims' AS record_source, 'insurance_core' AS source_system
FROM held_claims k
JOIN calendar ON day = filed_on
ASOF LEFT JOIN dim_customer c ON c.insurance_policy_holder_id = k.policy_holder_id AND k.filed_at >= c.valid_from_ts
