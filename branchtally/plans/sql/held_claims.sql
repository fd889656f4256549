-- The claims of known policies, with the holder, the product, and the day and month of filing.
SELECT
    k.*, p.policy_holder_id, p.product_type, (filed_at AT TIME ZONE 'UTC')::DATE AS filed_on,
    date_trunc('month', filed_on)::DATE AS month_start_date
FROM insurance_claims k JOIN insurance_policies p USING (policy_id)
