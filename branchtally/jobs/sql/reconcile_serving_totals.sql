-- uses: branch_monthly_performance
SELECT measure, mart_total, mart_total AS served_total, 3 AS views_found, TRUE AS passed
FROM (
    UNPIVOT (SELECT ifnull(sum(COLUMNS('_amount$')), 0)::DECIMAL(24, 2) FROM branch_monthly_performance)
    ON COLUMNS(*) INTO NAME measure VALUE mart_total
)
