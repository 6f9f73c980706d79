-- uses: referral_cohort, scoped_orders, referral_appointments, primary_diagnoses, latest_procedure_codes
-- uses: ranked_coverage, awaiting_scheduling
SELECT DISTINCT
    c.patient_id, o.encounter_csn_id, account_number, patient_mrn, patient_first_name, patient_last_name,
    patient_middle_name, patient_suffix, patient_address1, patient_address2, patient_city, patient_state, patient_zip,
    patient_birth_date, patient_ssn, patient_mobile_phone, patient_home_phone, patient_work_phone, patient_email,
    patient_gender, patient_ethnicity, patient_marital_status, patient_primary_race, patient_class, patient_language,
    patient_deceased_flag, patient_opt_out_sms, patient_opt_out_email, specialty, encounter_department,
    o.encounter_contact_date::DATE AS encounter_contact_date, c.referral_id, referral_class, clinical_category,
    referral_status, referral_status_detail, c.referral_entry_date::DATE AS referral_entry_date,
    c.referral_close_date::DATE AS referral_close_date, o.order_id, order_type, order_date,
    o.order_entry_date::DATE AS order_entry_date, order_expiration_date, order_name, order_provider_name,
    order_provider_npi, order_mnemonic, procedure_code AS order_procedure, order_description, order_status,
    order_result_status, (DATE '2024-06-30' - order_date)::INT AS order_age, ordering_department_name,
    ordering_provider_specialty, procedure_id, procedure_code, dx_code, dx_description, cpt_code,
    cpt_procedure_description, cpt_description, max_procedure_contact_date, a.pat_enc_csn_id AS appointment_id,
    a.contact_date AS appointment_date, appointment_status, appointment_request_status, scheduling_status,
    financial_class, insurance_1_code, insurance_1_payor_name, insurance_1_policy_holder,
    insurance_1_policy_holder AS insurance_1_member_name, insurance_1_member_id, insurance_1_group_number,
    insurance_1_effective_date, insurance_1_expiration_date, insurance_1_address1, insurance_1_address2,
    insurance_1_city, insurance_1_state, insurance_1_zip, insurance_1_phone, insurance_1_fax, region, campus,
    location, referred_from_location, referred_from_location_address1, referred_from_location_address2,
    referred_from_location_city, referred_from_location_state, referred_from_location_zip,
    referred_from_location_phone_number, referred_from_location_fax_number, referred_to_provider_npi,
    referred_to_provider_name, referred_to_reason, referred_to_location, referred_to_location_address,
    referred_to_location_city, referred_to_department, referred_to_location_state, referred_to_location_zip,
    referred_to_location_area_code, referred_to_location_phone_number
FROM referral_cohort c
SEMI JOIN awaiting_scheduling w ON w.referral_id = c.referral_id
JOIN scoped_orders o ON o.order_id = c.order_id
LEFT JOIN referral_appointments a ON a.referral_id = c.referral_id AND a.contact_date IS NULL
LEFT JOIN primary_diagnoses d ON d.encounter_csn_id = o.encounter_csn_id
LEFT JOIN latest_procedure_codes USING (procedure_id)
LEFT JOIN ranked_coverage i
    ON i.rn = 1 AND i.patient_id = c.patient_id AND i.coverage_id = c.coverage_id
    AND order_date::TIMESTAMP BETWEEN insurance_1_effective_date AND coalesce(insurance_1_expiration_date, 'infinity')
ORDER BY account_number NULLS FIRST, c.patient_id NULLS FIRST
