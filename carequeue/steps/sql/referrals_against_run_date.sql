SELECT referral_id, entry_date, DATE '2024-06-30' AS run_date, entry_date >= TIMESTAMP '2024-07-01' AS entered_later
FROM referral
