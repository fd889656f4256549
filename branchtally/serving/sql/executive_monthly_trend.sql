-- uses: branch_monthly_performance
SELECT
    month_start_date, sum(lent)::DECIMAL(24, 2) AS total_loan_disbursement_amount,
    sum(repaid)::DECIMAL(24, 2) AS total_repayment_amount, sum(claimed)::DECIMAL(24, 2) AS total_claim_amount,
    sum(cross_sold)::BIGINT AS total_cross_sell_customers,
    sum(repaid) / nullif(sum(lent), 0) AS repayment_coverage_ratio,
    sum(claimed) / nullif(sum(lent), 0) AS claim_to_disbursement_ratio,
    sum(lent) / nullif(sum(loans), 0) AS avg_disbursement_per_loan
FROM branch_monthly_performance m(_, branch_id, month_start_date, lent, loans, repaid, policies, claimed, cross_sold)
GROUP BY 1
ORDER BY 1
