SELECT
    'loan_changes' AS feed, count(*) AS row_count, count(*) FILTER (loan_id IS NULL) AS missing_id_rows,
    count(*) FILTER (status NOT IN ('active', 'closed', 'defaulted')) AS unlisted_rows,
    min(principal_amount) AS min_amount, max(loaded_at) AS newest_at
FROM loan_changes
UNION ALL
SELECT
    'repayment_events', count(*), count(*) FILTER (repayment_id IS NULL),
    count(*) FILTER (status NOT IN ('completed', 'failed')), min(amount), max(published_at)
FROM repayment_events
UNION ALL
SELECT 'claim_messages', count(*), count(*) FILTER (claim_id IS NULL), NULL, NULL, max(published_at)
FROM claim_messages
