SELECT r.*
FROM referral r
WHERE NOT EXISTS (SELECT 1 FROM sched_appt a WHERE a.referral_id = r.referral_id)
    OR EXISTS (SELECT 1 FROM sched_appt a WHERE a.referral_id = r.referral_id AND a.contact_date IS NULL)
