-- uses: eligible_referrals, current_versions
SELECT
    r.referral_id,
    r.pat_id AS patient_id,
    count(*) FILTER (appt_status_c = 3) AS cancellations,
    count(*) FILTER (appt_status_c = 4) AS no_shows,
    max(contact_date)::DATE AS last_appointment_day,
    (DATE '2024-06-30' - last_appointment_day)::INT AS days_since
FROM eligible_referrals r
JOIN current_versions a ON a.referral_id = r.referral_id
GROUP BY 1, 2
HAVING count(*) = count(contact_date) AND count(*) = cancellations + no_shows
