-- uses: order_screening
SELECT * FROM order_proc WHERE order_proc_id IN (SELECT order_id FROM order_screening WHERE in_scope)
