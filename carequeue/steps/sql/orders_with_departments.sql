SELECT
    order_proc_id AS order_id,
    (SELECT name FROM master_file WHERE record_id = pat_loc_id) AS department_name,
    (SELECT name FROM master_file WHERE record_id = authrzing_dept_id) AS ordering_department_name,
    (SELECT name FROM master_file WHERE record_id = department_id) AS encounter_department
FROM order_proc
LEFT JOIN pat_enc USING (pat_enc_csn_id)
