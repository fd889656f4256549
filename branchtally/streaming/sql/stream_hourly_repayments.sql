SELECT
    branch_id, hour_start, count(*) AS event_count, count(*) FILTER (e.status = 'failed') AS failed_count,
    ifnull(sum(amount) FILTER (e.status = 'completed'), 0)::DECIMAL(24, 2) AS completed_amount,
    count(*) FILTER (published_at >= hour_start + INTERVAL 1 HOUR) AS late_count
FROM (
    SELECT DISTINCT *, date_trunc('hour', paid_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
    FROM repayment_events WHERE paid_at IS NOT NULL
) e
JOIN lending_loans USING (loan_id)
GROUP BY 1, 2
