-- uses: fact_disbursement_backdated, monthly_claims_counted_once
-- uses: monthly_repayments, monthly_active_policies, monthly_cross_sell
SELECT
    md5(concat(branch_id, '|', month_start_date)) AS branch_month_sk, branch_id, month_start_date,
    ifnull(COLUMNS(* EXCLUDE (branch_id, month_start_date, claim_count)), 0)
FROM (
    FROM (
        SELECT
            branch_id, month_start_date, sum(loan_disbursement_amount)::DECIMAL(24, 2) AS loan_disbursement_amount,
            count(*) AS number_of_loans
        FROM fact_disbursement_backdated JOIN calendar ON day_key = disbursement_date_key
        GROUP BY ALL
    )
    NATURAL FULL JOIN monthly_repayments
    NATURAL FULL JOIN monthly_active_policies
    NATURAL FULL JOIN monthly_claims_counted_once
    NATURAL FULL JOIN monthly_cross_sell
)
