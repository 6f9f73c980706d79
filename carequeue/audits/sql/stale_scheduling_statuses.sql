-- uses: referral_screening, current_versions
SELECT r.referral_id, r.pat_id AS patient_id, r.refd_to_dept_id AS department_id, name AS scheduling_status,
    (DATE '2024-06-30' - r.entry_date::DATE)::INT AS days_since_entry
FROM referral r
JOIN referral_screening s ON s.referral_id = r.referral_id AND recent AND living
JOIN code_name ON code_set = 'sched_status_c' AND code = sched_status_c
ANTI JOIN current_versions a
    ON a.referral_id = r.referral_id AND a.contact_date IS NOT NULL AND a.appt_status_c IN (1, 2)
WHERE rtrim(name, ' ') IN ('All Visits Complete', 'All Visits Scheduled')
