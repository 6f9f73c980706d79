SELECT
    c.coverage_id,
    c.payor_id,
    c.benefit_plan_id,
    payor.name AS payor_name,
    benefit_plan.name AS benefit_plan_name,
    coalesce(benefit_plan.payor_id = c.payor_id, false) AS plan_matches_payor
FROM coverage c
LEFT JOIN master_file payor ON payor.record_id = c.payor_id
LEFT JOIN master_file benefit_plan ON benefit_plan.record_id = c.benefit_plan_id
