SELECT
    repayment_id, loan_id, customer_id, row_number() OVER so_far AS entry_number, paid_at, amount,
    r.status AS repayment_status,
    (principal_amount - sum(if(r.status = 'completed', amount, 0)) OVER so_far)::DECIMAL(24, 2) AS balance_after
FROM lending_repayments r JOIN lending_loans USING (loan_id)
WINDOW so_far AS (PARTITION BY loan_id ORDER BY paid_at, repayment_id)
