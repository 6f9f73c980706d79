-- uses: orders_in_scope
SELECT *, row_number() OVER (
    PARTITION BY proc_id
    ORDER BY contact_date DESC NULLS LAST, cpt_code NULLS FIRST, description NULLS FIRST, name_history NULLS FIRST
) AS rn
FROM proc_history
SEMI JOIN orders_in_scope USING (proc_id)
