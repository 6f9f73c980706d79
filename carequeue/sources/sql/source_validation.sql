WITH
    declared (table_name, column_name) AS (
        SELECT 'patient', column_name FROM (DESCRIBE patient)
        UNION ALL SELECT 'referral', column_name FROM (DESCRIBE referral)
        UNION ALL SELECT 'referral_link', column_name FROM (DESCRIBE referral_link)
        UNION ALL SELECT 'order_proc', column_name FROM (DESCRIBE order_proc)
        UNION ALL SELECT 'pat_enc', column_name FROM (DESCRIBE pat_enc)
        UNION ALL SELECT 'pat_enc_dx', column_name FROM (DESCRIBE pat_enc_dx)
        UNION ALL SELECT 'sched_appt', column_name FROM (DESCRIBE sched_appt)
        UNION ALL SELECT 'coverage', column_name FROM (DESCRIBE coverage)
        UNION ALL SELECT 'coverage_member', column_name FROM (DESCRIBE coverage_member)
        UNION ALL SELECT 'master_file', column_name FROM (DESCRIBE master_file)
        UNION ALL SELECT 'proc_history', column_name FROM (DESCRIBE proc_history)
        UNION ALL SELECT 'code_name', column_name FROM (DESCRIBE code_name)
    ),
    stored (table_name, content) AS (
        SELECT 'patient', to_json(patient) FROM patient
        UNION ALL SELECT 'referral', to_json(referral) FROM referral
        UNION ALL SELECT 'referral_link', to_json(referral_link) FROM referral_link
        UNION ALL SELECT 'order_proc', to_json(order_proc) FROM order_proc
        UNION ALL SELECT 'pat_enc', to_json(pat_enc) FROM pat_enc
        UNION ALL SELECT 'pat_enc_dx', to_json(pat_enc_dx) FROM pat_enc_dx
        UNION ALL SELECT 'sched_appt', to_json(sched_appt) FROM sched_appt
        UNION ALL SELECT 'coverage', to_json(coverage) FROM coverage
        UNION ALL SELECT 'coverage_member', to_json(coverage_member) FROM coverage_member
        UNION ALL SELECT 'master_file', to_json(master_file) FROM master_file
        UNION ALL SELECT 'proc_history', to_json(proc_history) FROM proc_history
        UNION ALL SELECT 'code_name', to_json(code_name) FROM code_name
    )
SELECT
    table_name,
    column_name,
    count(content) AS row_count,
    count(content) - count(content ->> column_name) AS null_count,
    count(*) FILTER (regexp_full_match((content -> column_name)::VARCHAR, '" *"|\[\]')) AS blank_count
FROM declared
LEFT JOIN stored USING (table_name)
GROUP BY ALL
