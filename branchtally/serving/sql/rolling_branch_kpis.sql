-- uses: branch_monthly_performance
WITH looking_back AS (
    SELECT m.*, shown::DATE AS shown_month, date_diff('month', month_start_date, shown) AS age
    FROM branch_monthly_performance m, generate_series(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) s(shown)
), sums AS (
    SELECT
        branch_id, shown_month AS month_start_date,
        sum(if(age = 0, loan_disbursement_amount, 0))::DECIMAL(24, 2) AS loan_disbursement_amount,
        sum(if(age IN (0, 1, 2), loan_disbursement_amount, 0))::DECIMAL(24, 2) AS disbursement_3m,
        sum(if(age IN (0, 1, 2), repayment_amount, 0))::DECIMAL(24, 2) AS repayment_3m,
        sum(if(age IN (0, 1, 2), claim_amount, 0))::DECIMAL(24, 2) AS claim_3m,
        sum(if(age = 12, loan_disbursement_amount, 0)) AS year_ago
    FROM looking_back
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (year_ago), repayment_3m / nullif(disbursement_3m, 0) AS coverage_ratio_3m,
    claim_3m / nullif(disbursement_3m, 0) AS claim_ratio_3m,
    (loan_disbursement_amount - year_ago) / nullif(year_ago, 0) AS disbursement_growth
FROM sums
