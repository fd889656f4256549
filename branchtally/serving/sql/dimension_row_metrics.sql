-- uses: calendar, dim_branch, dim_customer
SELECT metric, date_trunc('month', dated)::DATE AS month_start_date, count(*) AS row_count
FROM (
    SELECT 'calendar_rows', day FROM calendar
    UNION ALL SELECT 'branch_dimension_rows', valid_from_ts AT TIME ZONE 'UTC' FROM dim_branch
    UNION ALL SELECT 'customer_dimension_rows', valid_from_ts AT TIME ZONE 'UTC' FROM dim_customer
) counted(metric, dated)
GROUP BY ALL
