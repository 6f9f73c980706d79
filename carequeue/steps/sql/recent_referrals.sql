SELECT referral_id, entry_date FROM referral WHERE entry_date >= TIMESTAMP '2023-07-01'
