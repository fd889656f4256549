SELECT * FROM lending_customers QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_id)
