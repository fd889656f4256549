-- The resolved rows of the newest snapshot of customers.
-- uses: customer_360
SELECT * FROM customer_360 WHERE loaded_at = (SELECT max(loaded_at) FROM lending_customers)
