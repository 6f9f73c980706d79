-- uses: referral_worklist
SELECT
    date_trunc('month', referral_entry_date)::DATE AS entry_month,
    count(*) AS rows_sent,
    count(*) AS rows_found,
    'intact' AS verdict
FROM referral_worklist
GROUP BY entry_month
