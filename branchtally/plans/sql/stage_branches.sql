SELECT
    * EXCLUDE (loaded_at),
    'staging.lending_branches' AS record_source, 'lending_core' AS source_system, loaded_at
FROM lending_branches
