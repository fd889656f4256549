WITH trimmed AS (
    SELECT line_id, trim(COLUMNS(* EXCLUDE (line_id)), ' ') FROM policy_extract
), typed AS (
    SELECT
        line_id,
        if(policy_id SIMILAR TO '[0-9]{1,18}', try_cast(policy_id AS BIGINT), NULL) AS policy_id,
        if(policy_holder_id SIMILAR TO '[0-9]{1,18}', try_cast(policy_holder_id AS BIGINT), NULL) AS policy_holder_id,
        if(length(policy_number) BETWEEN 1 AND 64, policy_number, NULL) AS policy_number,
        if(length(product_type) BETWEEN 1 AND 64, product_type, NULL) AS product_type,
        if(premium_amount SIMILAR TO '[0-9]+(\.[0-9]+)?',
            try_cast(try_cast(premium_amount AS DECIMAL(38, 2)) AS DECIMAL(14, 2)), NULL) AS premium_amount,
        if(coverage_start_date SIMILAR TO '\d{4}-\d\d-\d\d' AND coverage_start_date > '0001',
            try_cast(coverage_start_date AS DATE), NULL) AS coverage_start_date,
        if(coverage_end_date SIMILAR TO '\d{4}-\d\d-\d\d' AND coverage_end_date > '0001',
            try_cast(coverage_end_date AS DATE), NULL) AS coverage_end_date,
        if(status IN ('active', 'lapsed', 'cancelled'), status, NULL) AS status
    FROM trimmed
)
SELECT
    *,
    concat_ws(
        ',',
        if(policy_id IS NULL, 'policy_id', NULL),
        if(policy_holder_id IS NULL, 'policy_holder_id', NULL),
        if(policy_number IS NULL, 'policy_number', NULL),
        if(product_type IS NULL, 'product_type', NULL),
        if(premium_amount IS NULL, 'premium_amount', NULL),
        if(coverage_start_date IS NULL, 'coverage_start_date', NULL),
        if(coverage_end_date IS NULL, 'coverage_end_date', NULL),
        if(status IS NULL, 'status', NULL)
    ) AS bad_columns,
    bad_columns = '' AS accepted
FROM typed
