-- uses: branch_monthly_performance
SELECT row_number() OVER (ORDER BY month_start_date DESC, branch_id)::INTEGER AS row_rank, *
FROM branch_monthly_performance
QUALIFY row_rank <= 20
