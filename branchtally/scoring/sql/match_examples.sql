-- The pairs that the match score is given for, without the score.
-- uses: people
WITH newest AS (
    SELECT
        system, id, year(created_at AT TIME ZONE 'UTC') >= 2023 AS is_recent,
        if(national_id SIMILAR TO '0*', NULL, national_id) AS label,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone, lower(email) AS email, name
    FROM people
    WHERE loaded_at = (SELECT max(loaded_at) FROM lending_customers)
), keyed AS (
    SELECT *
    FROM (UNPIVOT newest ON phone, email, name INTO NAME kind VALUE text)
    WHERE text <> ''
    QUALIFY count(*) OVER (PARTITION BY system, kind, text) <= 20
)
SELECT
    c.id AS customer_id, h.id AS policy_holder_id, count(*)::INTEGER AS shared_keys,
    c.label = h.label AS same_person, c.is_recent AS is_holdout
FROM keyed c JOIN keyed h USING (kind, text)
WHERE c.system = 'lending_core' AND h.system = 'insurance_core'
GROUP BY ALL
