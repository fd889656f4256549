-- uses: branch_monthly_kpi_base
SELECT month_start_date, branch_id, total_claim_amount, total_loan_disbursement_amount, claim_to_disbursement_ratio
FROM branch_monthly_kpi_base
WHERE total_loan_disbursement_amount > 0
