-- uses: matched_people
WITH persons AS (
    SELECT
        CASE match_method
            WHEN 'national_id' THEN 'nid|' || national_id
            WHEN 'phone_and_name' THEN 'ph|' || phone_number || '|' || name
            ELSE system[:3] || '|' || id
        END AS identity,
        match_method, loaded_at,
        any_value(p) FILTER (system = 'lending_core') AS c,
        any_value(p) FILTER (system = 'insurance_core') AS h
    FROM matched_people p
    GROUP BY ALL
)
SELECT
    md5(identity) AS master_customer_id, c.id AS lending_customer_id, h.id AS insurance_policy_holder_id, match_method,
    ifnull(c.national_id, h.national_id) AS national_id,
    ifnull(c.phone_number, h.phone_number) AS phone_number,
    ifnull(c.name, h.name) AS normalized_full_name,
    c.primary_branch_id AS primary_branch_id, c.full_name AS lending_full_name, h.full_name AS insurance_full_name,
    c.email AS lending_email, h.email AS insurance_email, 'int_customer_identity_resolution' AS record_source, loaded_at
FROM persons
