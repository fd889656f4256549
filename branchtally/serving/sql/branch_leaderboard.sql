-- uses: branch_monthly_kpi_base
SELECT
    row_number() OVER (ORDER BY total_loan_disbursement_amount DESC, branch_id)::INTEGER AS row_rank,
    * EXCLUDE (month_start_date, total_active_policies, total_number_of_loans)
FROM branch_monthly_kpi_base
WHERE month_start_date = DATE '2026-03-01'
