-- uses: eligible_referrals, referral_code_names
SELECT referral_id, entry_date, pat_living_stat_c, scheduling_status
FROM eligible_referrals
JOIN patient USING (pat_id)
JOIN referral_code_names USING (referral_id)
