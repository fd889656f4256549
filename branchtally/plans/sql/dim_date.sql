-- uses: calendar_centre
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS date_day, isodow(day)::INTEGER AS iso_day_of_week,
    monthname(day) AS month_name, year(day)::INTEGER AS year_number, month(day)::INTEGER AS month_number,
    strftime(day, '%Y-%m') AS year_month_label, date_trunc('month', day)::DATE AS month_start_date,
    isodow(day) > 5 AS is_weekend
FROM (SELECT run_date + unnest(range(-800, 801))::INTEGER AS day FROM calendar_centre)
WHERE day IS NOT NULL
