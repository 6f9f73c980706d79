-- uses: orders_in_scope
SELECT
    e.pat_enc_csn_id AS encounter_csn_id,
    e.referral_id AS encounter_referral_id,
    coalesce(m.current_icd10_list, m.current_icd9_list) AS dx_code,
    m.name AS dx_description
FROM pat_enc e
SEMI JOIN orders_in_scope o ON o.pat_enc_csn_id = e.pat_enc_csn_id
JOIN pat_enc_dx d ON d.pat_enc_csn_id = e.pat_enc_csn_id AND rtrim(d.primary_dx_yn, ' ') = 'Y'
LEFT JOIN master_file m ON m.record_id = d.dx_id
