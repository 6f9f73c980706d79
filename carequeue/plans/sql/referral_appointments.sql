-- uses: referral_cohort
SELECT a.*, s.name AS appointment_status
FROM sched_appt a
SEMI JOIN referral_cohort c ON c.referral_id = a.referral_id
LEFT JOIN code_name s ON s.code_set = 'appt_status_c' AND s.code = a.appt_status_c
