SELECT coverage_id, city, phone
FROM coverage c
LEFT JOIN master_file m ON m.record_id = c.benefit_plan_id AND m.payor_id = c.payor_id
