-- uses: insured_months
SELECT branch_id, month_start_date, count(DISTINCT policy_id) AS active_policy_count FROM insured_months GROUP BY ALL
