SELECT d.*, e.referral_id FROM pat_enc_dx d JOIN pat_enc e ON e.pat_enc_csn_id = d.pat_enc_csn_id
