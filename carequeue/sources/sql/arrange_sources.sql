WITH dated AS (
    SELECT 'referral' AS table_name, entry_date AS moment FROM referral
    UNION ALL SELECT 'order_proc', standing_exp_date FROM order_proc
    UNION ALL SELECT 'coverage_member', mem_eff_to_date FROM coverage_member
    UNION ALL SELECT 'patient', NULL FROM patient
    UNION ALL SELECT 'referral_link', NULL FROM referral_link
    UNION ALL SELECT 'pat_enc', NULL FROM pat_enc
    UNION ALL SELECT 'pat_enc_dx', NULL FROM pat_enc_dx
    UNION ALL SELECT 'sched_appt', NULL FROM sched_appt
    UNION ALL SELECT 'coverage', NULL FROM coverage
    UNION ALL SELECT 'master_file', NULL FROM master_file
    UNION ALL SELECT 'proc_history', NULL FROM proc_history
    UNION ALL SELECT 'code_name', NULL FROM code_name
), group_sizes AS (
    SELECT 'coverage_member' AS table_name, count(*) AS size FROM coverage_member GROUP BY pat_id, coverage_id
    UNION ALL SELECT 'proc_history', count(*) FROM proc_history GROUP BY proc_id
)
SELECT
    table_name,
    (CASE WHEN year(moment) < 2100 THEN greatest(100 * year(moment) + month(moment), 199001) END)::INT AS stored_month,
    largest_group,
    count(*) AS row_count
FROM dated
LEFT JOIN (SELECT table_name, max(size) AS largest_group FROM group_sizes GROUP BY ALL) USING (table_name)
GROUP BY ALL
