-- uses: fact_policy, fact_claim
SELECT
    ifnull(product_type, 'unknown') AS product_type, ifnull(match_method, 'unknown') AS match_method,
    sum(premium_amount)::DECIMAL(24, 2) AS fct_total_premium_amount,
    sum(claim_amount)::DECIMAL(24, 2) AS fct_total_claim_amount
FROM (
    SELECT product_type, customer_key, premium_amount FROM fact_policy
    UNION ALL BY NAME
    SELECT product_type, k.customer_key, claim_amount FROM fact_claim k LEFT JOIN fact_policy USING (policy_id)
)
LEFT JOIN dim_customer USING (customer_key)
GROUP BY 1, 2
