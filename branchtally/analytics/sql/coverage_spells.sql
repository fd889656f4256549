-- A spell starts on a policy's first day if no policy covers the day before.
WITH active AS (
    FROM insurance_policies WHERE status = 'active' AND coverage_start_date <= coverage_end_date
), starts AS (
    SELECT DISTINCT p.policy_holder_id, p.coverage_start_date AS spell_start
    FROM active p
    ANTI JOIN active q ON q.policy_holder_id = p.policy_holder_id
        AND p.coverage_start_date - 1 BETWEEN q.coverage_start_date AND q.coverage_end_date
), spells AS (
    SELECT
        p.policy_holder_id, spell_start, max(coverage_end_date) AS spell_end, count(*) AS policy_count,
        sum(premium_amount)::DECIMAL(24, 2) AS premium_amount
    FROM active p ASOF JOIN starts s ON s.policy_holder_id = p.policy_holder_id AND coverage_start_date >= spell_start
    GROUP BY 1, 2
)
SELECT
    *,
    (spell_start - lag(spell_end) OVER (PARTITION BY policy_holder_id ORDER BY spell_start) - 1)::INTEGER AS gap_days
FROM spells
