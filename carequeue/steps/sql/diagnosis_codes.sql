SELECT pat_enc_csn_id, dx_id, coalesce(current_icd10_list, current_icd9_list) AS dx_code
FROM pat_enc_dx
LEFT JOIN master_file ON record_id = dx_id
