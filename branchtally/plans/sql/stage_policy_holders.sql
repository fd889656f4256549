SELECT
    policy_holder_id, national_id, phone_number, full_name,
    trim(regexp_replace(upper(full_name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS normalized_full_name,
    email, created_at,
    'staging.insurance_policy_holders' AS record_source, 'insurance_core' AS source_system, loaded_at
FROM insurance_policy_holders
