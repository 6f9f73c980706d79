-- uses: scoped_orders
SELECT
    encounter_csn_id, account_number, patient_class, encounter_department,
    encounter_contact_date::DATE AS encounter_contact_date, order_id, order_type, order_date,
    order_entry_date::DATE AS order_entry_date, order_expiration_date, order_name, order_provider_name,
    order_provider_npi, order_mnemonic, procedure_code AS order_procedure, order_description, order_status,
    order_result_status, (DATE '2024-06-30' - order_date)::INT AS order_age, ordering_department_name,
    ordering_provider_specialty, procedure_id, procedure_code, appointment_request_status, financial_class, region,
    campus, location, COLUMNS('^referred_from_location')
FROM scoped_orders
