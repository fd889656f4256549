-- uses: insured_months
SELECT branch_id, month_start_date, count(DISTINCT master_customer_id) AS cross_sell_customer_count
FROM insured_months i
WHERE EXISTS (
    SELECT 1
    FROM lending_loans l JOIN customer_360 c ON c.lending_customer_id = l.customer_id
    WHERE c.master_customer_id = i.master_customer_id
        AND l.branch_id = i.branch_id
        AND date_trunc('month', l.disbursement_date) = i.month_start_date
)
GROUP BY ALL
