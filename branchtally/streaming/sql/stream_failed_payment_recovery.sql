SELECT DISTINCT ON (f.event_id)
    f.event_id, f.loan_id, f.amount, f.paid_at, s.event_id AS recovery_event_id, s.paid_at AS recovered_at
FROM repayment_events f
LEFT JOIN (FROM repayment_events WHERE status = 'completed') s
    ON s.loan_id = f.loan_id AND s.amount = f.amount
    AND s.paid_at > f.paid_at AND s.paid_at <= f.paid_at + INTERVAL 24 HOURS
WHERE f.status = 'failed' AND f.loan_id IS NOT NULL AND f.amount IS NOT NULL AND f.paid_at IS NOT NULL
ORDER BY s.paid_at, s.event_id
