-- uses: awaiting_scheduling, appointments_with_status
SELECT DISTINCT r.referral_id, a.pat_enc_csn_id AS appointment_id, a.appointment_status
FROM awaiting_scheduling r
LEFT JOIN appointments_with_status a ON a.referral_id = r.referral_id AND a.contact_date IS NULL
