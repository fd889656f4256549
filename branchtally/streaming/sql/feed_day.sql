-- The run date at the end of the feeds.
SELECT DATE '2026-06-10' AS run_date
