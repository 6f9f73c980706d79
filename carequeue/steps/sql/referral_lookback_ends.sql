SELECT referral_id, entry_date, entry_date::DATE + 365 AS last_recent_day FROM referral
