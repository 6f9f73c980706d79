-- uses: referral_screening
SELECT * FROM referral WHERE referral_id IN (SELECT referral_id FROM referral_screening WHERE eligible)
