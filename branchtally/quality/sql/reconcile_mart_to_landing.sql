-- uses: branch_monthly_performance
WITH landed AS (
    SELECT measure, date_trunc('month', dated)::DATE AS month_start_date, sum(amount)::DECIMAL(24, 2) AS landed_total
    FROM (
        SELECT 'loan_disbursement_amount', disbursement_date, principal_amount FROM lending_loans
        UNION ALL
        SELECT 'repayment_amount', paid_at AT TIME ZONE 'UTC', if(status = 'completed', amount, 0)
        FROM lending_repayments
        UNION ALL
        SELECT 'claim_amount', filed_at AT TIME ZONE 'UTC', claim_amount FROM insurance_claims
    ) amounts(measure, dated, amount)
    GROUP BY ALL
)
SELECT
    measure, month_start_date, landed_total, ifnull(sum(amount), 0)::DECIMAL(24, 2) AS mart_total,
    (mart_total - landed_total)::DECIMAL(24, 2) AS difference, difference = 0 AS agrees
FROM landed
LEFT JOIN (UNPIVOT branch_monthly_performance ON COLUMNS('_amount$') INTO NAME measure VALUE amount)
    USING (measure, month_start_date)
GROUP BY 1, 2, 3
