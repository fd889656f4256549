SELECT *, batch_count >= 3 AND max_rows_per_id >= 2 AS passed, bool_and(passed) OVER () AS gate_passed
FROM (
    SELECT 'lending_branches', count(DISTINCT loaded_at), ifnull(max(copies), 0)
    FROM (SELECT loaded_at, count(*) OVER (PARTITION BY branch_id) AS copies FROM lending_branches)
    UNION ALL
    SELECT 'lending_customers', count(DISTINCT loaded_at), ifnull(max(copies), 0)
    FROM (SELECT loaded_at, count(*) OVER (PARTITION BY customer_id) AS copies FROM lending_customers)
) depths(table_name, batch_count, max_rows_per_id)
