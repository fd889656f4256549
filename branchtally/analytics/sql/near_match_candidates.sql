-- Compares all pairs that share a phone. DuckDB counts edits in bytes, so each pair is first rewritten in an
-- alphabet of one byte per code point.
-- uses: current_people
WITH unmatched AS (
    SELECT *,
        nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone,
        regexp_extract_all(normalized_full_name, '(?s).') AS letters
    FROM current_people
), pairs AS (
    SELECT
        c.lending_customer_id, h.insurance_policy_holder_id, c.letters AS ours, h.letters AS theirs,
        list_distinct(c.letters || h.letters) AS alphabet
    FROM unmatched c JOIN unmatched h USING (phone)
    WHERE c.match_method = 'unmatched_lending' AND h.match_method = 'unmatched_insurance'
), measured AS (
    SELECT lending_customer_id, insurance_policy_holder_id, levenshtein(
        concat(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN ours], '')),
        concat(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN theirs], ''))
    )::INTEGER AS name_distance
    FROM pairs
)
SELECT DISTINCT ON (lending_customer_id) *, count(*) OVER (PARTITION BY lending_customer_id) AS candidate_count
FROM measured
WHERE name_distance <= 2
ORDER BY name_distance, insurance_policy_holder_id
