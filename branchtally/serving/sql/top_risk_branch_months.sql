-- uses: branch_risk_watchlist
SELECT
    row_number() OVER (
        ORDER BY claim_to_disbursement_ratio DESC, total_claim_amount DESC, branch_id, month_start_date
    )::INTEGER AS row_rank,
    *
FROM branch_risk_watchlist
QUALIFY row_rank <= 30
