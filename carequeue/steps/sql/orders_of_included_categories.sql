-- uses: order_screening
SELECT order_id, proc_id AS procedure_id, proc_cat_id AS procedure_category
FROM order_proc
JOIN order_screening ON order_id = order_proc_id AND category_ok
JOIN master_file ON record_id = proc_id
