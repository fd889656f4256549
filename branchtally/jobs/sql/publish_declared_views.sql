-- uses: fact_claim
SELECT
    date_trunc('month', filed_at AT TIME ZONE 'UTC')::DATE AS month_start_date, claim_status,
    count(*) AS claim_count, count(settled_at) AS settled_count, sum(claim_amount)::DECIMAL(24, 2) AS total_claim_amount
FROM fact_claim
GROUP BY ALL
