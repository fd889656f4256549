WITH sides AS (
    SELECT 'lending_customers' AS table_name, 1 AS sign, customer_id AS record_id, * FROM source_lending_customers
    UNION ALL BY NAME SELECT 'lending_customers' AS table_name, -1 AS sign, customer_id AS record_id, *
        FROM lending_customers QUALIFY loaded_at = max(loaded_at) OVER ()
    UNION ALL BY NAME SELECT 'insurance_policy_holders' AS table_name, 1 AS sign, policy_holder_id AS record_id, *
        FROM source_insurance_policy_holders
    UNION ALL BY NAME SELECT 'insurance_policy_holders' AS table_name, -1 AS sign, policy_holder_id AS record_id, *
        FROM insurance_policy_holders QUALIFY loaded_at = max(loaded_at) OVER ()
    UNION ALL BY NAME SELECT 'lending_loans' AS table_name, 1 AS sign, loan_id AS record_id, * FROM source_lending_loans
    UNION ALL BY NAME SELECT 'lending_loans' AS table_name, -1 AS sign, loan_id AS record_id, * FROM lending_loans
    UNION ALL BY NAME SELECT 'lending_repayments' AS table_name, 1 AS sign, repayment_id AS record_id, *
        FROM source_lending_repayments
    UNION ALL BY NAME SELECT 'lending_repayments' AS table_name, -1 AS sign, repayment_id AS record_id, *
        FROM lending_repayments
), cells AS (
    -- One order of the columns that agrees with that of each table.
    SELECT
        table_name, record_id, sign, coalesce(principal_amount, amount, 0) AS money, place, column_name,
        to_json(sides) ->> column_name AS cell
    FROM sides, unnest([
        'national_id', 'phone_number', 'full_name', 'email', 'primary_branch_id', 'application_id', 'customer_id',
        'branch_id', 'principal_amount', 'loan_id', 'amount', 'paid_at', 'status', 'disbursement_date', 'created_at'
    ]) WITH ORDINALITY names(column_name, place)
), differing AS (
    SELECT table_name, record_id, place, column_name, sum(sign) AS side, sum(sign * money) AS difference
    FROM cells
    GROUP BY ALL
    HAVING side <> 0 OR count(DISTINCT [cell]) > 1
)
SELECT
    table_name, record_id,
    CASE side WHEN 1 THEN 'only_in_source' WHEN -1 THEN 'only_in_landing' ELSE 'changed' END AS finding,
    string_agg(column_name, ',' ORDER BY place) FILTER (side = 0) AS changed_columns,
    if(table_name IN ('lending_loans', 'lending_repayments'), difference, NULL)::DECIMAL(24, 2) AS amount_difference
FROM differing
GROUP BY table_name, record_id, side, difference
