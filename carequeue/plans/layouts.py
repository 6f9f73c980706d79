"""Column lists for the worklist and its wide stages, in the order downstream consumers expect.

Some column names are misleading, but are kept for backward compatibility:

* ``patient_opt_out_sms`` and ``patient_opt_out_email`` are ``Y`` when the patient *allows* the channel.
* ``patient_deceased_flag`` is the raw living status, not a boolean flag.
* ``insurance_1_code`` is the plan name, and ``insurance_1_member_name`` duplicates the policy holder.
* ``order_procedure`` duplicates ``procedure_code``.
* ``appointment_date`` is always null, since only undated appointments are listed.
"""

WORKLIST_COLUMNS = """
    patient_id encounter_csn_id account_number patient_mrn patient_first_name patient_last_name patient_middle_name
    patient_suffix patient_address1 patient_address2 patient_city patient_state patient_zip patient_birth_date
    patient_ssn patient_mobile_phone patient_home_phone patient_work_phone patient_email patient_gender
    patient_ethnicity patient_marital_status patient_primary_race patient_class patient_language
    patient_deceased_flag patient_opt_out_sms patient_opt_out_email specialty

    encounter_department encounter_contact_date

    referral_id referral_class clinical_category referral_status referral_status_detail referral_entry_date
    referral_close_date

    order_id order_type order_date order_entry_date order_expiration_date order_name order_provider_name
    order_provider_npi order_mnemonic order_procedure order_description order_status order_result_status order_age
    ordering_department_name ordering_provider_specialty

    procedure_id procedure_code dx_code dx_description cpt_code cpt_procedure_description cpt_description
    max_procedure_contact_date

    appointment_id appointment_date appointment_status appointment_request_status scheduling_status

    financial_class insurance_1_code insurance_1_payor_name insurance_1_policy_holder insurance_1_member_name
    insurance_1_member_id insurance_1_group_number insurance_1_effective_date insurance_1_expiration_date
    insurance_1_address1 insurance_1_address2 insurance_1_city insurance_1_state insurance_1_zip insurance_1_phone
    insurance_1_fax

    region campus location referred_from_location referred_from_location_address1 referred_from_location_address2
    referred_from_location_city referred_from_location_state referred_from_location_zip
    referred_from_location_phone_number referred_from_location_fax_number

    referred_to_provider_npi referred_to_provider_name referred_to_reason referred_to_location
    referred_to_location_address referred_to_location_city referred_to_department referred_to_location_state
    referred_to_location_zip referred_to_location_area_code referred_to_location_phone_number
""".split()

REFERRAL_COHORT_COLUMNS = """
    referral_id referral_entry_date referral_close_date order_id patient_id patient_mrn primary_payor
    referral_status scheduling_status patient_first_name patient_last_name patient_middle_name patient_suffix
    patient_address1 patient_address2 patient_city patient_state patient_zip patient_birth_date patient_ssn
    patient_mobile_phone patient_home_phone patient_work_phone patient_email patient_gender patient_ethnicity
    patient_marital_status patient_primary_race patient_language referred_to_provider_name
    referred_to_provider_npi referred_to_reason coverage_id patient_deceased_flag patient_opt_out_sms
    patient_opt_out_email referral_class clinical_category referral_status_detail specialty referred_to_location
    referred_to_location_address referred_to_location_city referred_to_department referred_to_location_state
    referred_to_location_zip referred_to_location_area_code referred_to_location_phone_number
""".split()

SCOPED_ORDER_COLUMNS = """
    order_id order_date order_entry_date order_description encounter_csn_id order_patient_id order_status
    order_result_status procedure_code order_name order_mnemonic order_provider_name order_provider_npi
    ordering_provider_specialty order_type department_name ordering_department_name location region campus
    procedure_id order_expiration_date account_number encounter_contact_date patient_class encounter_department
    referred_from_location referred_from_location_address1 referred_from_location_address2
    referred_from_location_city referred_from_location_state referred_from_location_zip
    referred_from_location_phone_number referred_from_location_fax_number financial_class
    appointment_request_status
""".split()

RANKED_COVERAGE_COLUMNS = """
    insurance_1_code insurance_1_payor_name insurance_1_policy_holder insurance_1_member_id
    insurance_1_group_number insurance_1_effective_date insurance_1_expiration_date insurance_1_address1
    insurance_1_address2 insurance_1_city insurance_1_state insurance_1_zip insurance_1_phone insurance_1_fax
    pat_coverage_id patient_id coverage_id payor_id rn
""".split()

INSURANCE_COLUMNS = [
    name for name in WORKLIST_COLUMNS if name.startswith("insurance_1_")
]
