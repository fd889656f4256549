-- uses: loan_payments
SELECT branch_id, month_start_date, sum(received)::DECIMAL(24, 2) AS repayment_amount FROM loan_payments GROUP BY ALL
