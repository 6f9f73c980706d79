SELECT referral_id, entry_date, entry_date::DATE AS entry_day, close_date::DATE AS close_day FROM referral
