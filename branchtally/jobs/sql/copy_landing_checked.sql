-- uses: landing_quality_scan, landed_rows
SELECT table_name, check_name, column_name, coalesce(landed, 0) AS rows_tested, observed, passed
FROM landing_quality_scan
LEFT JOIN (SELECT table_name, count(*) AS landed FROM landed_rows GROUP BY ALL) USING (table_name)
WHERE check_name <> 'duplicate'
