-- uses: eligible_referrals
SELECT referral_id, pat_id AS patient_id, entry_date FROM eligible_referrals
