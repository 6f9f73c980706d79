-- uses: orders_in_scope
SELECT proc_id AS procedure_id FROM orders_in_scope GROUP BY 1
