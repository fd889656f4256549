SELECT
    * EXCLUDE (loaded_at) RENAME (status AS claim_status),
    'staging.insurance_claims' AS record_source, 'insurance_core' AS source_system, loaded_at
FROM insurance_claims
