SELECT
    event_id, e.loan_id, paid_at, amount,
    CASE
        WHEN e.loan_id IS NULL OR paid_at IS NULL THEN 'unknown'
        WHEN is_deleted THEN 'deleted'
        WHEN change_id IS NOT NULL THEN 'changed'
        WHEN l.loan_id IS NOT NULL THEN 'landed'
        ELSE 'unknown'
    END AS loan_state,
    change_id,
    CASE loan_state WHEN 'changed' THEN c.branch_id WHEN 'landed' THEN l.branch_id END AS branch_id,
    CASE loan_state WHEN 'changed' THEN c.principal_amount WHEN 'landed' THEN l.principal_amount END
        AS principal_amount,
    CASE loan_state WHEN 'changed' THEN c.status WHEN 'landed' THEN l.status END AS loan_status
FROM repayment_events e
LEFT JOIN loan_changes c ON c.loan_id = e.loan_id AND committed_at <= paid_at
LEFT JOIN lending_loans l ON l.loan_id = e.loan_id
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY committed_at DESC, change_id DESC) = 1
