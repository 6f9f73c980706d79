SELECT
    pat_id AS patient_id, pat_mrn_id AS patient_mrn, pat_first_name AS patient_first_name,
    pat_last_name AS patient_last_name, pat_middle_name AS patient_middle_name, add_line_1 AS patient_address1,
    add_line_2 AS patient_address2, city AS patient_city, zip AS patient_zip, ssn AS patient_ssn,
    home_phone AS patient_home_phone, work_phone AS patient_work_phone, email_address AS patient_email,
    pat_living_stat_c AS patient_deceased_flag, send_sms_yn AS patient_opt_out_sms,
    notif_pat_email_yn AS patient_opt_out_email
FROM patient
