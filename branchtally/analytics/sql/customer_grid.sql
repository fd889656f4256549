-- Every customer at every load, with the row found there and at the load before; null where there is none.
SELECT
    ids.customer_id, loads.loaded_at, found.present,
    lag(found.present) OVER (PARTITION BY ids.customer_id ORDER BY loads.loaded_at) AS earlier
FROM (SELECT DISTINCT customer_id FROM lending_customers) ids
JOIN (SELECT DISTINCT loaded_at FROM lending_customers) loads ON TRUE
LEFT JOIN (SELECT customer_id, loaded_at, c AS present FROM lending_customers c) found USING (customer_id, loaded_at)
