-- Every day within 800 days of the run date.
-- uses: run_day
SELECT day, date_trunc('month', day)::DATE AS month_start_date, strftime(day, '%Y%m%d')::INTEGER AS day_key
FROM (SELECT run_date + unnest(range(-800, 801))::INTEGER AS day FROM run_day)
