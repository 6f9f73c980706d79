-- uses: order_screening
SELECT order_id, order_class_c FROM order_proc JOIN order_screening ON order_id = order_proc_id WHERE class_ok
