-- The run date on which the definitions are stated.
SELECT DATE '2026-04-10' AS run_date
