-- uses: referral_worklist
SELECT DISTINCT account_number, patient_id, referral_id, order_id FROM referral_worklist ORDER BY ALL NULLS FIRST
