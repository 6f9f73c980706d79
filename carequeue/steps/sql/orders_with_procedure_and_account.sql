SELECT order_proc_id AS order_id, name AS order_name, hsp_account_id AS account_number,
    contact_date AS encounter_contact_date
FROM order_proc
LEFT JOIN master_file ON record_id = proc_id
LEFT JOIN pat_enc USING (pat_enc_csn_id)
