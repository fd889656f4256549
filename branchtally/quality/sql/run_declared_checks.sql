WITH
events AS (FROM repayment_events),
upserts AS (FROM loan_changes WHERE NOT is_deleted),
on_events(check_name, column_name, found) AS (
    SELECT 'not_null', 'repayment_id', count(*) FROM events WHERE repayment_id IS NULL
    UNION ALL SELECT 'not_null', 'paid_at', count(*) FROM events WHERE paid_at IS NULL
    UNION ALL SELECT 'unique', 'event_id', count(event_id)
        FROM (SELECT event_id FROM events GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'unique_combination', 'repayment_id', count(*)
        FROM (SELECT repayment_id, status FROM events GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values', 'status', count(DISTINCT status)
        FROM events WHERE status NOT IN ('completed', 'failed')
    UNION ALL SELECT 'relationships', 'loan_id', count(loan_id) FROM events ANTI JOIN lending_loans USING (loan_id)
    UNION ALL SELECT 'minimum', 'amount', min(amount) FROM events
    UNION ALL SELECT 'freshness', 'published_at',
        floor((epoch_us(TIMESTAMPTZ '2026-06-10 23:59:59+00') - epoch_us(max(published_at))) / 1e6)::BIGINT
        FROM events
),
on_changes(check_name, column_name, found) AS (
    SELECT 'missing', 'customer_id', count(*) FROM upserts WHERE customer_id IS NULL
    UNION ALL SELECT 'duplicate', 'change_id', count(change_id)
        FROM (SELECT change_id FROM upserts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'invalid', 'status', count(*) FROM upserts WHERE status NOT IN ('active', 'closed', 'defaulted')
)
SELECT
    table_name, check_name, column_name, found::DECIMAL(24, 2) AS observed,
    CASE check_name WHEN 'minimum' THEN found >= 0 WHEN 'freshness' THEN found < 172800 ELSE found = 0 END IS TRUE
        AS passed
FROM (SELECT 'repayment_events' AS table_name, * FROM on_events UNION ALL SELECT 'loan_changes', * FROM on_changes)
