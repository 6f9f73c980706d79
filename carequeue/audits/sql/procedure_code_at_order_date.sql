SELECT
    o.order_proc_id AS order_id,
    o.proc_id AS procedure_id,
    held.contact_date AS version_date,
    held.cpt_code,
    newest.cpt_code AS latest_cpt_code,
    held.cpt_code IS DISTINCT FROM newest.cpt_code AS differs
FROM order_proc o
LEFT JOIN (
    SELECT DISTINCT ON (proc_id) * FROM proc_history ORDER BY contact_date DESC NULLS LAST, cpt_code NULLS FIRST
) newest ON newest.proc_id = o.proc_id
LEFT JOIN proc_history held ON held.proc_id = o.proc_id AND held.contact_date::DATE <= o.ordering_date::DATE
QUALIFY row_number() OVER (PARTITION BY o.order_proc_id ORDER BY held.contact_date DESC, held.cpt_code NULLS FIRST) = 1
