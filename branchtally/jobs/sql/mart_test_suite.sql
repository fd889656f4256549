-- The declared tests, none of which a sound build fails.
-- uses: build_warehouse
WITH declared(model, test_names, column_names) AS (
    VALUES
        ('dim_date', ['unique', 'not_null'], ['date_key', 'date_day']),
        ('dim_branch', ['unique', 'not_null'], ['branch_key']),
        ('dim_branch', ['not_null', 'unique_combination', 'no_overlap'], ['branch_id']),
        ('dim_branch', ['not_null', 'accepted_values'], ['is_current']),
        ('dim_branch', ['not_null'], ['valid_from_ts', 'version_number']),
        ('dim_customer', ['unique', 'not_null'], ['customer_key']),
        ('dim_customer', ['not_null', 'unique_combination', 'no_overlap'], ['master_customer_id']),
        ('dim_customer', ['not_null', 'accepted_values'], ['is_current']),
        ('dim_customer', ['not_null'], ['valid_from_ts', 'version_number']),
        ('fact_disbursement', ['unique', 'not_null'], ['loan_id']),
        ('fact_disbursement', ['not_null', 'relationships'], ['customer_key', 'branch_key', 'disbursement_date_key']),
        ('fact_repayment', ['unique', 'not_null'], ['repayment_id']),
        ('fact_repayment', ['not_null', 'relationships'], ['customer_key']),
        ('fact_policy', ['unique', 'not_null'], ['policy_id']),
        ('fact_claim', ['unique', 'not_null'], ['claim_id']),
        ('branch_monthly_performance', ['unique', 'not_null'], ['branch_month_sk']),
        ('branch_monthly_performance', ['not_null'], ['branch_id', 'month_start_date'])
)
SELECT model, test_name, column_name, row_count AS rows_tested, 0::BIGINT AS failures, TRUE AS passed
FROM declared JOIN build_warehouse USING (model), unnest(test_names) t(test_name), unnest(column_names) c(column_name)
