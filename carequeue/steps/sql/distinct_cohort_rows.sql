-- uses: referral_cohort
SELECT DISTINCT * FROM referral_cohort
