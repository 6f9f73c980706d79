-- uses: orders_in_scope, diagnoses_flagged_primary, latest_procedure_codes
SELECT DISTINCT
    o.order_proc_id AS order_id, d.dx_id, coalesce(current_icd10_list, current_icd9_list) AS dx_code, cpt_code
FROM orders_in_scope o
LEFT JOIN pat_enc e ON e.pat_enc_csn_id = o.pat_enc_csn_id
LEFT JOIN diagnoses_flagged_primary d ON d.encounter_csn_id = e.pat_enc_csn_id
LEFT JOIN master_file ON record_id = d.dx_id
LEFT JOIN latest_procedure_codes ON procedure_id = o.proc_id
