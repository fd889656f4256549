SELECT * EXCLUDE (reason), if(reason IS NULL, 'landing', 'quarantine') AS destination, reason
FROM (
    SELECT DISTINCT *, CASE
        WHEN repayment_id IS NULL OR loan_id IS NULL OR amount IS NULL OR paid_at IS NULL OR status IS NULL
            THEN 'missing_value'
        WHEN status NOT IN ('completed', 'failed') THEN 'unlisted_status'
        WHEN amount < 0 THEN 'negative_amount'
    END AS reason
    FROM repayment_events
)
