-- uses: referral_cohort
SELECT
    (SELECT name FROM master_file WHERE record_id = policy.benefit_plan_id) AS insurance_1_code,
    (SELECT name FROM master_file WHERE record_id = policy.payor_id) AS insurance_1_payor_name,
    policy.subscr_name AS insurance_1_policy_holder,
    policy.subscr_num AS insurance_1_member_id,
    policy.group_num AS insurance_1_group_number,
    span.mem_eff_from_date AS insurance_1_effective_date,
    span.mem_eff_to_date AS insurance_1_expiration_date,
    own_plan.address_line_1 AS insurance_1_address1,
    own_plan.address_line_2 AS insurance_1_address2,
    own_plan.city AS insurance_1_city,
    (SELECT name FROM code_name WHERE code_set = 'state_c' AND code = own_plan.state_c) AS insurance_1_state,
    own_plan.zip AS insurance_1_zip,
    own_plan.phone AS insurance_1_phone,
    own_plan.fax_num AS insurance_1_fax,
    span.coverage_id AS pat_coverage_id,
    span.pat_id AS patient_id,
    span.coverage_id,
    policy.payor_id,
    row_number() OVER (
        PARTITION BY span.pat_id, span.coverage_id
        ORDER BY span.mem_eff_to_date NULLS FIRST, span.filing_order DESC NULLS LAST, span.mem_eff_from_date NULLS FIRST
    )::INT AS rn
FROM coverage_member span
SEMI JOIN referral_cohort c ON c.coverage_id = span.coverage_id
LEFT JOIN coverage policy ON policy.coverage_id = span.coverage_id
LEFT JOIN master_file own_plan ON own_plan.record_id = policy.benefit_plan_id AND own_plan.payor_id = policy.payor_id
WHERE coalesce(span.mem_eff_to_date::DATE >= DATE '2024-06-30' - 365, true)
