-- uses: landed_columns, invalid_value_records
SELECT
    table_name, check_name, column_name, found::DECIMAL(24, 2) AS observed,
    CASE check_name WHEN 'minimum' THEN found >= 0 WHEN 'freshness' THEN found < 172800 ELSE found = 0 END IS TRUE
        AS passed
FROM (
    SELECT table_name, 'missing', column_name, null_count FROM landed_columns WHERE is_required
    UNION ALL
    SELECT table_name, 'duplicate', column_name, repeats
    FROM landed_columns
    WHERE is_id OR column_name = 'policy_number'
    UNION ALL
    SELECT table_name, 'invalid', column_name, count(rule_name)
    FROM landed_columns LEFT JOIN invalid_value_records USING (table_name, column_name)
    WHERE column_name IN ('status', 'email')
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'minimum', column_name, min(money)
    FROM landed_columns LEFT JOIN landed_rows USING (table_name)
    WHERE column_name LIKE '%amount%'
    GROUP BY ALL
    UNION ALL
    SELECT
        table_name, 'freshness', column_name,
        floor((epoch_us(TIMESTAMPTZ '2026-04-10 23:59:59+00') - epoch_us(max(loaded_at))) / 1e6)::BIGINT
    FROM landed_columns LEFT JOIN landed_rows USING (table_name)
    WHERE column_name = 'loaded_at'
    GROUP BY ALL
) checks(table_name, check_name, column_name, found)
