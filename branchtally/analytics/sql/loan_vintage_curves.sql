-- uses: loan_payments
WITH ages AS (
    SELECT *,
        unnest(generate_series(0, date_diff('month', vintage_month, DATE '2026-04-01')))::INTEGER AS months_on_book
    FROM (
        SELECT
            date_trunc('month', disbursement_date)::DATE AS vintage_month, count(*) AS loan_count,
            sum(principal_amount)::DECIMAL(24, 2) AS principal_amount
        FROM lending_loans
        GROUP BY 1
    )
), paid AS (
    SELECT
        date_trunc('month', disbursement_date)::DATE AS vintage_month,
        greatest(date_diff('month', disbursement_date, paid_on), 0) AS age, received
    FROM loan_payments
)
SELECT
    vintage_month, months_on_book, loan_count, principal_amount,
    sum(if(age = months_on_book, received, 0))::DECIMAL(24, 2) AS repaid_amount,
    sum(if(age <= months_on_book, received, 0))::DECIMAL(24, 2) AS cumulative_repaid,
    cumulative_repaid / nullif(principal_amount, 0) AS repaid_ratio
FROM ages LEFT JOIN paid USING (vintage_month)
GROUP BY 1, 2, 3, 4
