-- uses: keyed_loans, keyed_repayments, fact_policy, fact_claim
SELECT fact, outcome, count(*) AS row_count, sum(amount)::DECIMAL(24, 2) AS amount_total
FROM (
    SELECT fact, amount, CASE
        WHEN branch_id IS NULL THEN 'no_parent'
        WHEN day_key IS NULL THEN 'outside_calendar'
        WHEN branch_key IS NULL THEN 'no_branch_version'
        WHEN customer_key IS NULL THEN 'no_customer_version'
        ELSE 'kept'
    END AS outcome
    FROM (
        SELECT 'fact_disbursement' AS fact, principal_amount AS amount, * FROM keyed_loans
        UNION ALL BY NAME SELECT 'fact_repayment' AS fact, * FROM keyed_repayments
    )
    UNION ALL
    SELECT fact, amount, CASE
        WHEN parent IS NULL THEN 'no_parent'
        WHEN kept IS NULL THEN 'outside_calendar'
        WHEN customer_key IS NULL THEN 'kept_without_customer'
        ELSE 'kept'
    END
    FROM (
        SELECT 'fact_policy', p.premium_amount, p.policy_id, f.policy_id, f.customer_key
        FROM insurance_policies p LEFT JOIN fact_policy f ON f.policy_id = p.policy_id
        UNION ALL
        SELECT 'fact_claim', k.claim_amount, p.policy_id, f.claim_id, f.customer_key
        FROM insurance_claims k
        LEFT JOIN insurance_policies p ON p.policy_id = k.policy_id
        LEFT JOIN fact_claim f ON f.claim_id = k.claim_id
    ) insured(fact, amount, parent, kept, customer_key)
)
GROUP BY ALL
