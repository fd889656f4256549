-- uses: matched_people
SELECT
    loaded_at, rule_name, match_key,
    count(*) FILTER (system = 'lending_core') AS customer_count,
    count(*) FILTER (system = 'insurance_core') AS holder_count,
    customer_count * holder_count AS candidate_pairs,
    min(id) FILTER (system = 'lending_core') AS chosen_customer_id,
    min(id) FILTER (system = 'insurance_core') AS chosen_holder_id
FROM (
    SELECT 'national_id' AS rule_name, national_id AS match_key, * FROM matched_people WHERE national_id IS NOT NULL
    UNION ALL SELECT 'phone_and_name', phone_number || '|' || name, * FROM matched_people WHERE NOT by_id
)
GROUP BY 1, 2, 3
HAVING candidate_pairs > 1
