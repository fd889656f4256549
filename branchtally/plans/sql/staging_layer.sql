-- uses: landed_rows
SELECT
    'stg_' || table_name AS model, record_id, loaded_at, customer_id AS lending_customer_id, status AS record_status,
    trim(regexp_replace(upper(full_name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS normalized_full_name,
    'staging.' || table_name AS record_source,
    split_part(table_name, '_', 1) || '_core' AS source_system
FROM landed_rows
