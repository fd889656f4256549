-- uses: conform_policy_extract
WITH updates AS (
    SELECT DISTINCT ON (policy_id) * EXCLUDE (line_id, bad_columns, accepted)
    FROM conform_policy_extract WHERE accepted ORDER BY line_id DESC
), changed AS (
    FROM updates EXCEPT SELECT * EXCLUDE (loaded_at) FROM insurance_policies
)
SELECT
    *, TIMESTAMPTZ '2026-04-11 23:59:59+00' AS loaded_at,
    if(policy_id IN (SELECT policy_id FROM insurance_policies), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, if(policy_id IN (SELECT policy_id FROM updates), 'unchanged', 'kept')
FROM insurance_policies ANTI JOIN changed USING (policy_id)
