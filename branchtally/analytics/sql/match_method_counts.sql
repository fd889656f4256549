-- uses: customer_360
SELECT match_method, count(*) AS row_count, count(DISTINCT master_customer_id) AS master_count
FROM customer_360
GROUP BY ALL
