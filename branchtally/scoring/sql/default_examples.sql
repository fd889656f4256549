-- The loans that the default score is given for, without the score.
-- uses: loan_payments
SELECT
    l.loan_id, CASE l.status WHEN 'defaulted' THEN TRUE WHEN 'closed' THEN FALSE END AS defaulted,
    l.disbursement_date >= DATE '2025-04-10' AS is_holdout, avg(if(p.status = 'failed', 1, 0)) AS early_failed_share
FROM lending_loans l
LEFT JOIN loan_payments p ON p.loan_id = l.loan_id AND p.paid_on - p.disbursement_date BETWEEN 0 AND 60
GROUP BY ALL
