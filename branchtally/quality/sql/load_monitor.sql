-- uses: landed_rows
SELECT
    *, lag(row_count) OVER loads AS previous_row_count,
    (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER loads)) // 1000000 AS gap_seconds,
    ifnull(2 * row_count < previous_row_count, FALSE) AS is_drop, ifnull(gap_seconds >= 172800, FALSE) AS is_overdue,
    loaded_at = max(loaded_at) OVER (PARTITION BY table_name) AS is_latest
FROM (SELECT table_name, loaded_at, count(*) AS row_count FROM landed_rows GROUP BY ALL)
WINDOW loads AS (PARTITION BY table_name ORDER BY loaded_at)
