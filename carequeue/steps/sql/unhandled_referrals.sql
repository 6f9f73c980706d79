-- uses: referral_screening, referral_code_names
SELECT referral_id, scheduling_status
FROM referral_code_names
JOIN referral_screening USING (referral_id)
WHERE status_open
