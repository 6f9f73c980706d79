SELECT referral_id, order_id, pat_id AS patient_id
FROM referral
JOIN referral_link USING (referral_id)
WHERE kind = 'order'
