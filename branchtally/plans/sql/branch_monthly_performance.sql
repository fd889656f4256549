-- uses: monthly_disbursements, monthly_repayments, monthly_active_policies, monthly_claims, monthly_cross_sell
SELECT
    md5(concat(branch_id, '|', month_start_date)) AS branch_month_sk, branch_id, month_start_date,
    ifnull(COLUMNS(* EXCLUDE (branch_id, month_start_date)), 0)
FROM (
    FROM monthly_disbursements
    NATURAL FULL JOIN monthly_repayments
    NATURAL FULL JOIN monthly_active_policies
    NATURAL FULL JOIN monthly_claims
    NATURAL FULL JOIN monthly_cross_sell
)
