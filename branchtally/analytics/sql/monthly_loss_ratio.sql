-- Earns each premium day by day.
-- uses: calendar, held_claims
SELECT
    product_type, month_start_date, count(earned) AS covered_days, ifnull(fsum(earned), 0) AS earned_premium,
    count(claimed) AS claim_count, ifnull(sum(claimed), 0)::DECIMAL(24, 2) AS claim_amount,
    claim_amount / nullif(earned_premium, 0) AS loss_ratio
FROM (
    SELECT product_type, day, premium_amount / (coverage_end_date - coverage_start_date + 1) AS earned
    FROM insurance_policies JOIN calendar ON day BETWEEN coverage_start_date AND coverage_end_date
    UNION ALL BY NAME
    SELECT product_type, filed_on AS day, claim_amount AS claimed FROM held_claims
)
JOIN calendar USING (day)
WHERE day <= (SELECT run_date FROM run_day)
GROUP BY 1, 2
