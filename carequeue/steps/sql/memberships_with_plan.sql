-- uses: membership_spans, coverage_payor_plan_view
SELECT s.*, v.payor_name, v.benefit_plan_name
FROM membership_spans s
LEFT JOIN coverage_payor_plan_view v ON v.coverage_id = s.coverage_id
