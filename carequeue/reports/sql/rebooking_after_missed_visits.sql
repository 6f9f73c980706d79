-- uses: current_versions
WITH failures AS (
    SELECT referral_id, if(appt_status_c = 3, coalesce(update_dttm, contact_date), contact_date) AS failed_at
    FROM current_versions
    WHERE appt_status_c IN (3, 4) AND contact_date IS NOT NULL
)
SELECT r.refd_to_dept_id AS department_id, count(DISTINCT r.referral_id) AS referrals,
    count(DISTINCT later.referral_id) FILTER (later.appt_made_dttm >= failed_at) AS rebooked,
    count(DISTINCT later.referral_id) - rebooked AS booked_ahead, rebooked / referrals AS rebooking_rate
FROM referral r
JOIN failures ON failures.referral_id = r.referral_id
LEFT JOIN current_versions later
    ON later.referral_id = r.referral_id AND later.appt_status_c IN (1, 2) AND later.contact_date IS NOT NULL
    AND (later.appt_made_dttm >= failed_at OR later.contact_date > failed_at)
GROUP BY 1
