-- uses: orders_in_scope
SELECT pat_enc_csn_id AS encounter_csn_id, hsp_account_id AS account_number, contact_date AS encounter_contact_date
FROM pat_enc
SEMI JOIN orders_in_scope USING (pat_enc_csn_id)
