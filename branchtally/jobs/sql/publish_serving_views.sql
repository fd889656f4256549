-- uses: executive_monthly_trend, branch_risk_watchlist
SELECT
    view_name, count(month_start_date) AS row_count,
    min(month_start_date) AS first_month, max(month_start_date) AS last_month,
    ifnull(sum(total_loan_disbursement_amount), 0)::DECIMAL(24, 2) AS disbursement_total,
    ifnull(sum(total_claim_amount), 0)::DECIMAL(24, 2) AS claim_total
FROM (
    SELECT unnest(['branch_monthly_kpi_base', 'executive_monthly_trend', 'branch_risk_watchlist']) AS view_name
    UNION ALL BY NAME SELECT 'branch_monthly_kpi_base' AS view_name, * FROM branch_monthly_kpi_base
    UNION ALL BY NAME SELECT 'executive_monthly_trend' AS view_name, * FROM executive_monthly_trend
    UNION ALL BY NAME SELECT 'branch_risk_watchlist' AS view_name, * FROM branch_risk_watchlist
)
GROUP BY ALL
