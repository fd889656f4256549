WITH parsed AS (
    SELECT
        message_id, claim_id, if(json_valid(payload), payload, NULL)::JSON AS body,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)' AS instant
    FROM claim_messages
), valid AS (
    SELECT
        claim_id, try_cast(body ->> 'policy_id' AS BIGINT) AS policy_id,
        try_cast(body ->> 'claim_amount' AS DECIMAL(14, 2)) AS claim_amount, body ->> 'status' AS status,
        try_cast(body ->> 'filed_at' AS TIMESTAMPTZ) AS filed_at,
        try_cast(body ->> 'settled_at' AS TIMESTAMPTZ) AS settled_at, message_id
    FROM parsed
    WHERE claim_id IS NOT NULL
        AND json_type(body, 'policy_id') IN ('BIGINT', 'UBIGINT') AND policy_id IS NOT NULL
        AND regexp_full_match(body ->> 'claim_amount', '\d{1,12}\.\d\d') AND json_type(body, 'claim_amount') = 'VARCHAR'
        AND status IN ('open', 'approved', 'denied', 'closed')
        AND regexp_full_match(body ->> 'filed_at', instant) AND filed_at IS NOT NULL
        AND ((body ->> 'settled_at') IS NULL
            OR regexp_full_match(body ->> 'settled_at', instant) AND settled_at IS NOT NULL)
)
SELECT DISTINCT ON (claim_id) * EXCLUDE (loaded_at)
FROM (FROM valid UNION ALL BY NAME FROM insurance_claims)
ORDER BY message_id DESC NULLS LAST
