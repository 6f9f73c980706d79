SELECT
    order_proc_id AS order_id,
    department.name AS department_name,
    site.name AS location,
    (SELECT name FROM code_name WHERE code_set = 'rpt_grp_seven' AND code = site.rpt_grp_seven) AS campus,
    (SELECT name FROM code_name WHERE code_set = 'rpt_grp_six' AND code = site.rpt_grp_six) AS region
FROM order_proc
LEFT JOIN master_file department ON department.record_id = pat_loc_id
LEFT JOIN master_file site ON site.record_id = department.rev_loc_id
