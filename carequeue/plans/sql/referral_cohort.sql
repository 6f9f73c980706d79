-- uses: eligible_referrals
WITH
    race AS (
        SELECT pat_id, entry.patient_race_c
        FROM (SELECT pat_id, unnest(races) AS entry FROM patient)
        WHERE entry.line = 1
    ),
    mobile AS (
        SELECT pat_id, entry.other_communic_num AS number
        FROM (SELECT pat_id, unnest(contacts) AS entry FROM patient)
        WHERE entry.other_communic_c = 1 AND entry.contact_priority = 1
    )
SELECT
    r.referral_id,
    r.entry_date AS referral_entry_date,
    r.close_date AS referral_close_date,
    order_link.order_id,
    r.pat_id AS patient_id,
    p.pat_mrn_id AS patient_mrn,
    (SELECT name FROM master_file WHERE record_id = policy.payor_id) AS primary_payor,
    (SELECT name FROM code_name WHERE code_set = 'rfl_status_c' AND code = r.rfl_status_c) AS referral_status,
    (SELECT name FROM code_name WHERE code_set = 'sched_status_c' AND code = r.sched_status_c) AS scheduling_status,
    p.pat_first_name AS patient_first_name,
    p.pat_last_name AS patient_last_name,
    p.pat_middle_name AS patient_middle_name,
    (SELECT name FROM code_name WHERE code_set = 'pat_name_suffix_c' AND code = p.pat_name_suffix_c) AS patient_suffix,
    p.add_line_1 AS patient_address1,
    p.add_line_2 AS patient_address2,
    p.city AS patient_city,
    (SELECT name FROM code_name WHERE code_set = 'state_c' AND code = p.state_c) AS patient_state,
    p.zip AS patient_zip,
    p.birth_date::DATE AS patient_birth_date,
    p.ssn AS patient_ssn,
    mobile.number AS patient_mobile_phone,
    p.home_phone AS patient_home_phone,
    p.work_phone AS patient_work_phone,
    p.email_address AS patient_email,
    (SELECT name FROM code_name WHERE code_set = 'sex_c' AND code = p.sex_c) AS patient_gender,
    (SELECT name FROM code_name WHERE code_set = 'ethnic_group_c' AND code = p.ethnic_group_c) AS patient_ethnicity,
    (SELECT name FROM code_name WHERE code_set = 'marital_status_c' AND code = p.marital_status_c)
        AS patient_marital_status,
    (SELECT name FROM code_name WHERE code_set = 'patient_race_c' AND code = race.patient_race_c)
        AS patient_primary_race,
    (SELECT name FROM code_name WHERE code_set = 'language_c' AND code = p.language_c) AS patient_language,
    provider.name AS referred_to_provider_name,
    provider.npi AS referred_to_provider_npi,
    (SELECT name FROM code_name WHERE code_set = 'rsn_for_rfl_c' AND code = r.rsn_for_rfl_c) AS referred_to_reason,
    coverage_link.cvg_id AS coverage_id,
    p.pat_living_stat_c AS patient_deceased_flag,
    p.send_sms_yn AS patient_opt_out_sms,
    p.notif_pat_email_yn AS patient_opt_out_email,
    (SELECT name FROM code_name WHERE code_set = 'rfl_class_c' AND code = r.rfl_class_c) AS referral_class,
    (SELECT name FROM code_name WHERE code_set = 'rfl_type_c' AND code = r.rfl_type_c) AS clinical_category,
    (SELECT name FROM code_name WHERE code_set = 'ref_status_c' AND code = r.ref_status_c) AS referral_status_detail,
    (SELECT m.specialty FROM master_file m WHERE m.record_id = p.cur_prim_loc_id) AS specialty,
    site.name AS referred_to_location,
    site.address_line_1 AS referred_to_location_address,
    site.city AS referred_to_location_city,
    (SELECT name FROM master_file WHERE record_id = r.refd_to_dept_id) AS referred_to_department,
    (SELECT name FROM code_name WHERE code_set = 'state_c' AND code = site.state_c) AS referred_to_location_state,
    site.zip AS referred_to_location_zip,
    site.area_code AS referred_to_location_area_code,
    site.phone AS referred_to_location_phone_number
FROM eligible_referrals r
JOIN patient p ON p.pat_id = r.pat_id
JOIN referral_link order_link ON order_link.referral_id = r.referral_id AND order_link.kind = 'order'
LEFT JOIN referral_link coverage_link
    ON coverage_link.referral_id = r.referral_id AND coverage_link.kind = 'coverage' AND coverage_link.line = 1
LEFT JOIN coverage policy ON policy.coverage_id = coverage_link.cvg_id
LEFT JOIN race ON race.pat_id = p.pat_id
LEFT JOIN mobile ON mobile.pat_id = p.pat_id
LEFT JOIN master_file provider ON provider.record_id = r.referral_prov_id
LEFT JOIN master_file site ON site.record_id = r.refd_to_loc_pos_id
