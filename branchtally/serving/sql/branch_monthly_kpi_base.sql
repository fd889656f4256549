-- uses: branch_monthly_performance
SELECT
    month_start_date, branch_id, lent AS total_loan_disbursement_amount, repaid AS total_repayment_amount,
    policies AS total_active_policies, loans AS total_number_of_loans, claimed AS total_claim_amount,
    cross_sold AS total_cross_sell_customers,
    repaid / nullif(lent, 0) AS repayment_coverage_ratio, claimed / nullif(lent, 0) AS claim_to_disbursement_ratio,
    lent / nullif(loans, 0) AS avg_disbursement_per_loan, cross_sold / nullif(loans, 0) AS cross_sell_per_loan_ratio
FROM branch_monthly_performance m(_, branch_id, month_start_date, lent, loans, repaid, policies, claimed, cross_sold)
