-- uses: linked_pairs
WITH tied (referral_id, record_kind, record_id, record_patient_id) AS (
    SELECT referral_id, 'order', order_id, pat_id FROM linked_pairs JOIN order_proc ON order_proc_id = order_id
    UNION SELECT referral_id, 'appointment', pat_enc_csn_id, pat_id FROM sched_appt
    UNION SELECT referral_id, 'encounter', pat_enc_csn_id, pat_id FROM pat_enc
)
SELECT tied.*, r.pat_id AS referral_patient_id
FROM tied
JOIN referral r ON r.referral_id = tied.referral_id AND r.pat_id <> tied.record_patient_id
