-- uses: unscheduled_orders, handled_statuses
SELECT DISTINCT
    u.referral_id,
    u.order_id,
    s.name AS scheduling_status,
    coalesce(m.current_icd10_list, m.current_icd9_list) AS dx_code,
    m.name AS dx_description
FROM unscheduled_orders u
JOIN referral r ON r.referral_id = u.referral_id
JOIN code_name s ON s.code_set = 'sched_status_c' AND s.code = r.sched_status_c
JOIN order_proc o ON o.order_proc_id = u.order_id
LEFT JOIN pat_enc e ON e.pat_enc_csn_id = o.pat_enc_csn_id
LEFT JOIN pat_enc_dx d ON d.pat_enc_csn_id = e.pat_enc_csn_id AND upper(rtrim(d.primary_dx_yn, ' ')) = 'Y'
LEFT JOIN master_file m ON m.record_id = d.dx_id
WHERE lower(rtrim(s.name, ' ')) NOT IN (SELECT lower(status) FROM handled_statuses)
