SELECT
    branch_id, date_trunc('month', applied_on)::DATE AS month_start_date, count(*) AS application_count,
    sum(amount_requested)::DECIMAL(24, 2) AS requested_amount, count(*) FILTER (status = 'approved') AS approved_count,
    count(*) FILTER (status = 'rejected') AS rejected_count, count(*) FILTER (status = 'pending') AS pending_count,
    count(funded) AS funded_count, ifnull(sum(funded), 0)::DECIMAL(24, 2) AS funded_amount,
    sum(first_funded - applied_on) / count(funded) AS avg_days_to_funding
FROM (
    SELECT
        a.*, (applied_at AT TIME ZONE 'UTC')::DATE AS applied_on,
        sum(principal_amount) AS funded, min(disbursement_date) AS first_funded
    FROM lending_loan_applications a LEFT JOIN lending_loans l ON l.application_id = a.application_id
    GROUP BY ALL
)
GROUP BY 1, 2
