-- uses: fact_rows
SELECT
    fact, date_trunc('month', day)::DATE AS month_start_date, count(*) AS row_count,
    min(day_key) AS min_date_key, max(day_key) AS max_date_key, count(DISTINCT customer_key) AS customer_versions,
    sum(amount)::DECIMAL(24, 2) AS amount_total
FROM fact_rows
GROUP BY ALL
