-- uses: current_versions
SELECT r.referral_id, r.refd_to_dept_id, r.entry_date, min(a.contact_date::DATE - r.entry_date::DATE)::INT AS wait_days
FROM referral r
JOIN current_versions a ON a.referral_id = r.referral_id
WHERE a.appt_status_c IN (1, 2) AND a.contact_date::DATE >= r.entry_date::DATE
GROUP BY ALL
