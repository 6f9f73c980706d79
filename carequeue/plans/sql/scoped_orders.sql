-- uses: orders_in_scope
WITH first_specialty AS (
    SELECT record_id, entry.specialty
    FROM (SELECT record_id, unnest(specialties) AS entry FROM master_file)
    WHERE entry.line = 1
)
SELECT
    o.order_proc_id AS order_id,
    o.ordering_date::DATE AS order_date,
    o.order_inst AS order_entry_date,
    o.description AS order_description,
    o.pat_enc_csn_id AS encounter_csn_id,
    o.pat_id AS order_patient_id,
    (SELECT name FROM code_name WHERE code_set = 'order_status_c' AND code = o.order_status_c) AS order_status,
    (SELECT name FROM code_name WHERE code_set = 'order_result_status_c' AND code = o.order_result_status_c)
        AS order_result_status,
    ordered.proc_code AS procedure_code,
    ordered.name AS order_name,
    ordered.order_display_name AS order_mnemonic,
    provider.name AS order_provider_name,
    provider.npi AS order_provider_npi,
    first_specialty.specialty AS ordering_provider_specialty,
    (SELECT name FROM code_name WHERE code_set = 'order_type_c' AND code = o.order_type_c) AS order_type,
    department.name AS department_name,
    (SELECT name FROM master_file WHERE record_id = o.authrzing_dept_id) AS ordering_department_name,
    site.name AS location,
    (SELECT name FROM code_name WHERE code_set = 'rpt_grp_six' AND code = site.rpt_grp_six) AS region,
    (SELECT name FROM code_name WHERE code_set = 'rpt_grp_seven' AND code = site.rpt_grp_seven) AS campus,
    o.proc_id AS procedure_id,
    o.standing_exp_date AS order_expiration_date,
    visit.hsp_account_id AS account_number,
    visit.contact_date AS encounter_contact_date,
    (SELECT name FROM code_name WHERE code_set = 'adt_pat_class_c' AND code = visit.adt_pat_class_c) AS patient_class,
    visit_department.name AS encounter_department,
    visit_site.name AS referred_from_location,
    site.address_line_1 AS referred_from_location_address1,
    site.address_line_2 AS referred_from_location_address2,
    site.city AS referred_from_location_city,
    (SELECT name FROM code_name WHERE code_set = 'state_c' AND code = site.state_c) AS referred_from_location_state,
    site.zip AS referred_from_location_zip,
    visit_site.emerg_phone AS referred_from_location_phone_number,
    visit_site.fax_num AS referred_from_location_fax_number,
    (SELECT name FROM code_name WHERE code_set = 'fin_class_c' AND code = o.fin_class_c) AS financial_class,
    (SELECT name FROM code_name WHERE code_set = 'appt_req_status_c' AND code = o.appt_req_status_c)
        AS appointment_request_status
FROM orders_in_scope o
LEFT JOIN master_file ordered ON ordered.record_id = o.proc_id
LEFT JOIN master_file provider ON provider.record_id = o.authrzing_prov_id
LEFT JOIN first_specialty ON first_specialty.record_id = o.authrzing_prov_id
LEFT JOIN master_file department ON department.record_id = o.pat_loc_id
LEFT JOIN master_file site ON site.record_id = department.rev_loc_id
LEFT JOIN pat_enc visit ON visit.pat_enc_csn_id = o.pat_enc_csn_id
LEFT JOIN master_file visit_department ON visit_department.record_id = visit.department_id
LEFT JOIN master_file visit_site ON visit_site.record_id = visit_department.rev_loc_id
