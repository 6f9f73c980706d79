-- uses: referral_worklist
SELECT
    financial_class,
    insurance_1_payor_name AS payor_name,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM referral_worklist) AS order_share
FROM referral_worklist
GROUP BY 1, 2
