-- uses: referral_worklist
SELECT * FROM referral_worklist
