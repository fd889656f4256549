SELECT
    * EXCLUDE (loaded_at) RENAME (status AS policy_status),
    'staging.insurance_policies' AS record_source, 'insurance_core' AS source_system, loaded_at
FROM insurance_policies
