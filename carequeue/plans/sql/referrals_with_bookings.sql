WITH dated AS (SELECT * FROM sched_appt WHERE contact_date IS NOT NULL)
SELECT
    r.*,
    EXISTS (SELECT 1 FROM dated a WHERE a.referral_id = r.referral_id) AS has_dated,
    EXISTS (SELECT 1 FROM sched_appt a WHERE a.referral_id = r.referral_id AND a.appt_status_c = 2) AS seen,
    (SELECT min(a.appt_made_dttm) FROM dated a WHERE a.referral_id = r.referral_id) AS first_booked_at
FROM referral r
