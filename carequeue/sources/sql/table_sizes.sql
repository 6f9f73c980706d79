SELECT 'patient' AS table_name, count(*) AS row_count FROM patient
UNION ALL SELECT 'referral', count(*) FROM referral
UNION ALL SELECT 'referral_link', count(*) FROM referral_link
UNION ALL SELECT 'order_proc', count(*) FROM order_proc
UNION ALL SELECT 'pat_enc', count(*) FROM pat_enc
UNION ALL SELECT 'pat_enc_dx', count(*) FROM pat_enc_dx
UNION ALL SELECT 'sched_appt', count(*) FROM sched_appt
UNION ALL SELECT 'coverage', count(*) FROM coverage
UNION ALL SELECT 'coverage_member', count(*) FROM coverage_member
UNION ALL SELECT 'master_file', count(*) FROM master_file
UNION ALL SELECT 'proc_history', count(*) FROM proc_history
UNION ALL SELECT 'code_name', count(*) FROM code_name
