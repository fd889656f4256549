-- uses: stream_land_repayments
SELECT DISTINCT ON (repayment_id) repayment_id, loan_id, amount, paid_at, status, loaded_at
FROM (FROM stream_land_repayments WHERE destination = 'landing' UNION ALL BY NAME FROM lending_repayments)
ORDER BY event_id DESC NULLS LAST
