-- Each record with the method that settles it. A rule takes the first record of each system under a key that
-- both systems have.
-- uses: people
WITH first_rule AS (
    SELECT *,
        national_id IS NOT NULL
        AND count(DISTINCT system) OVER (PARTITION BY loaded_at, national_id) = 2
        AND id = min(id) OVER (PARTITION BY loaded_at, national_id, system) AS by_id
    FROM people
)
SELECT *,
    CASE
        WHEN by_id THEN 'national_id'
        WHEN count(DISTINCT system) OVER (PARTITION BY by_id, loaded_at, phone_number, name) = 2
            AND id = min(id) OVER (PARTITION BY by_id, loaded_at, phone_number, name, system) THEN 'phone_and_name'
        ELSE 'unmatched_' || split_part(system, '_', 1)
    END AS match_method
FROM first_rule
