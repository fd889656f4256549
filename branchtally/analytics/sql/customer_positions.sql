-- uses: current_people, loan_payments, held_claims
SELECT
    master_customer_id, match_method, loan_count, ifnull(principal, 0)::DECIMAL(24, 2) AS principal_amount,
    ifnull(repaid, 0)::DECIMAL(24, 2) AS repaid_amount, policy_count,
    ifnull(premium, 0)::DECIMAL(24, 2) AS premium_amount, claim_count,
    ifnull(claimed, 0)::DECIMAL(24, 2) AS claim_amount,
    if(loan_count > 0, if(policy_count > 0, 'both', 'loans'), if(policy_count > 0, 'policies', 'none')) AS holds
FROM current_people,
    LATERAL (
        SELECT count(*), sum(principal_amount) FROM lending_loans WHERE customer_id = lending_customer_id
    ) l(loan_count, principal),
    LATERAL (SELECT sum(received) FROM loan_payments WHERE customer_id = lending_customer_id) r(repaid),
    LATERAL (
        SELECT count(*), sum(premium_amount) FROM insurance_policies WHERE policy_holder_id = insurance_policy_holder_id
    ) p(policy_count, premium),
    LATERAL (
        SELECT count(*), sum(claim_amount) FROM held_claims WHERE policy_holder_id = insurance_policy_holder_id
    ) k(claim_count, claimed)
