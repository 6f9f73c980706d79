SELECT
    referral_id,
    (SELECT name FROM code_name WHERE code_set = 'rfl_status_c' AND code = rfl_status_c) AS referral_status,
    (SELECT name FROM code_name WHERE code_set = 'sched_status_c' AND code = sched_status_c) AS scheduling_status,
    (SELECT name FROM code_name WHERE code_set = 'rfl_class_c' AND code = rfl_class_c) AS referral_class
FROM referral
