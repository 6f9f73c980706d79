WITH
    pointers (source_column, id, found) AS (
        SELECT 'referral.pat_id', pat_id, pat_id IN (SELECT pat_id FROM patient) FROM referral
        UNION ALL SELECT 'order_proc.pat_id', pat_id, pat_id IN (SELECT pat_id FROM patient) FROM order_proc
        UNION ALL SELECT 'coverage_member.pat_id', pat_id, pat_id IN (SELECT pat_id FROM patient) FROM coverage_member
        UNION ALL SELECT 'referral_link.referral_id', referral_id, referral_id IN (SELECT referral_id FROM referral)
            FROM referral_link
        UNION ALL SELECT 'sched_appt.referral_id', referral_id, referral_id IN (SELECT referral_id FROM referral)
            FROM sched_appt
        UNION ALL SELECT 'referral_link.order_id', order_id, order_id IN (SELECT order_proc_id FROM order_proc)
            FROM referral_link WHERE kind = 'order'
        UNION ALL SELECT 'order_proc.pat_enc_csn_id', pat_enc_csn_id,
            pat_enc_csn_id IN (SELECT pat_enc_csn_id FROM pat_enc) FROM order_proc
        UNION ALL SELECT 'pat_enc_dx.pat_enc_csn_id', pat_enc_csn_id,
            pat_enc_csn_id IN (SELECT pat_enc_csn_id FROM pat_enc) FROM pat_enc_dx
        UNION ALL SELECT 'referral_link.cvg_id', cvg_id, cvg_id IN (SELECT coverage_id FROM coverage)
            FROM referral_link WHERE kind = 'coverage'
        UNION ALL SELECT 'coverage_member.coverage_id', coverage_id, coverage_id IN (SELECT coverage_id FROM coverage)
            FROM coverage_member
        UNION ALL SELECT 'order_proc.proc_id', proc_id, proc_id IN (SELECT record_id FROM master_file) FROM order_proc
        UNION ALL SELECT 'pat_enc_dx.dx_id', dx_id, dx_id IN (SELECT record_id FROM master_file) FROM pat_enc_dx
    ),
    audited AS (
        SELECT unnest([
            'referral.pat_id', 'order_proc.pat_id', 'coverage_member.pat_id', 'referral_link.referral_id',
            'sched_appt.referral_id', 'referral_link.order_id',
            'order_proc.pat_enc_csn_id', 'pat_enc_dx.pat_enc_csn_id',
            'referral_link.cvg_id', 'coverage_member.coverage_id', 'order_proc.proc_id', 'pat_enc_dx.dx_id'
        ]) AS source_column
    )
SELECT
    audited.source_column,
    count(p.source_column) AS row_count,
    count(p.source_column) - count(id) AS null_rows,
    count(id) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT found) AS orphan_values
FROM audited
LEFT JOIN pointers p ON p.source_column = audited.source_column
GROUP BY 1
