-- uses: current_versions
SELECT pat_enc_csn_id, appt_status_c, hsp_account_id, adt_pat_class_c
FROM current_versions
LEFT JOIN pat_enc USING (pat_enc_csn_id)
