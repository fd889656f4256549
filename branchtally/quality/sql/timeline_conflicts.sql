-- uses: loan_payments, held_claims
SELECT rule_name, record_id, (must_precede - happened)::INTEGER AS days_off
FROM (
    SELECT 'loan_before_application', loan_id, (applied_at AT TIME ZONE 'UTC')::DATE, disbursement_date
    FROM lending_loans JOIN lending_loan_applications USING (application_id)
    UNION ALL SELECT 'repayment_before_loan', repayment_id, disbursement_date, paid_on FROM loan_payments
    UNION ALL SELECT 'reversed_coverage', policy_id, coverage_start_date, coverage_end_date FROM insurance_policies
    UNION ALL SELECT 'claim_before_coverage', claim_id, coverage_start_date, filed_on
    FROM held_claims JOIN insurance_policies USING (policy_id)
    UNION ALL SELECT 'claim_after_coverage', claim_id, filed_on, coverage_end_date
    FROM held_claims JOIN insurance_policies USING (policy_id)
    UNION ALL
    SELECT 'settled_before_filed', claim_id, (filed_at AT TIME ZONE 'UTC')::DATE, (settled_at AT TIME ZONE 'UTC')::DATE
    FROM insurance_claims
) pairs(rule_name, record_id, must_precede, happened)
WHERE happened < must_precede
