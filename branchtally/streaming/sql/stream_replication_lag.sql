SELECT
    loaded_at, sum(deliveries)::BIGINT AS delivered_rows, count(*) AS change_count,
    count(*) FILTER (is_deleted) AS delete_count, max(lag) AS max_lag_seconds, sum(lag) / count(*) AS mean_lag_seconds,
    max(committed_at) AS newest_committed_at
FROM (
    SELECT
        change_id, is_deleted, committed_at, loaded_at, count(*) AS deliveries,
        floor((epoch_us(loaded_at) - epoch_us(committed_at)) / 1e6)::BIGINT AS lag
    FROM loan_changes
    GROUP BY ALL
)
GROUP BY 1
