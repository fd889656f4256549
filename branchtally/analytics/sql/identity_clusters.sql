-- The transitive closure of all pairs of records that share a key.
-- uses: people
WITH RECURSIVE keys AS (
    SELECT system, id, [national_id] AS key FROM people WHERE national_id NOT SIMILAR TO '0*'
    UNION SELECT system, id, [phone_number, name] FROM people WHERE phone_number <> ''
), reach(source_system, source_id, system, id) AS (
    SELECT system, id, system, id FROM people
    UNION
    SELECT source_system, source_id, far.system, far.id
    FROM reach JOIN keys near USING (system, id) JOIN keys far ON far.key = near.key
)
SELECT
    source_system, source_id,
    ifnull('len|' || min(id) FILTER (system = 'lending_core'), 'ins|' || min(id)) AS cluster_id,
    count(*) AS cluster_size
FROM reach
GROUP BY 1, 2
