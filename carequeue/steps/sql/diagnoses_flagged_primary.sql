SELECT pat_enc_csn_id AS encounter_csn_id, dx_id FROM pat_enc_dx WHERE rtrim(primary_dx_yn, ' ') = 'Y'
