-- replaces: run_day by feed_day, lending_loans by fed_loans, lending_repayments by fed_repayments
-- replaces: insurance_claims by fed_claims
-- uses: branch_monthly_performance
FROM branch_monthly_performance
