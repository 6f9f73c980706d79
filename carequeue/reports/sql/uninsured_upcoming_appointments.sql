-- uses: current_versions
SELECT pat_enc_csn_id AS appointment_id, a.pat_id AS patient_id, contact_date::DATE AS appointment_day, referral_id,
    department_id, if(a.pat_id IS NULL, 'unknown_patient', 'uninsured') AS finding
FROM current_versions a
ANTI JOIN coverage_member m
    ON m.pat_id = a.pat_id
    AND contact_date::DATE BETWEEN mem_eff_from_date::DATE AND coalesce(mem_eff_to_date::DATE, 'infinity')
WHERE appt_status_c IN (1, 2) AND contact_date >= TIMESTAMP '2024-07-01'
