-- uses: orders_in_scope
SELECT
    h.proc_id AS procedure_id,
    h.contact_date AS max_procedure_contact_date,
    h.cpt_code,
    h.description AS cpt_procedure_description,
    h.name_history AS cpt_description,
    row_number() OVER (
        PARTITION BY h.proc_id
        ORDER BY h.contact_date DESC NULLS LAST, h.cpt_code NULLS FIRST, h.description NULLS FIRST,
            h.name_history NULLS FIRST
    )::INT AS rn
FROM proc_history h
SEMI JOIN orders_in_scope o ON o.proc_id = h.proc_id
QUALIFY rn = 1
