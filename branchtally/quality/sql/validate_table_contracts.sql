-- Takes the landing tables to have their declared columns and types, and the extract to be all text.
-- uses: landed_columns, invalid_value_records
WITH extract_cells AS (
    SELECT column_name, cell, count(*) AS copies
    FROM policy_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
    GROUP BY ALL
)
SELECT *, schema_state = 'ok' AND null_rows + repeated_values + unlisted_rows + too_long_rows = 0 AS passed
FROM (
    SELECT
        table_name, column_name, 'ok', if(is_required, null_count, 0),
        if(is_id AND NOT is_snapshot OR column_name = 'policy_number', repeats, 0),
        count(*) FILTER (rule_name = 'unlisted_status'), too_long
    FROM landed_columns LEFT JOIN invalid_value_records USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT
        'policy_extract', column_name,
        CASE WHEN column_name = 'loaded_at' THEN 'missing' WHEN longest IS NULL THEN 'wrong_type' ELSE 'ok' END,
        ifnull(sum(copies) FILTER (cell IS NULL), 0)::BIGINT,
        count(cell) FILTER (copies > 1 AND column_name IN ('policy_id', 'policy_number')),
        sum(if(column_name = 'status' AND cell NOT IN ('active', 'lapsed', 'cancelled'), copies, 0))::BIGINT,
        ifnull(sum(copies) FILTER (length(cell) > longest), 0)::BIGINT
    FROM landed_columns LEFT JOIN extract_cells USING (column_name)
    WHERE table_name = 'insurance_policies'
    GROUP BY ALL
    UNION ALL
    SELECT 'policy_extract', 'line_id', 'extra', 0, 0, 0, 0
) findings(table_name, column_name, schema_state, null_rows, repeated_values, unlisted_rows, too_long_rows)
