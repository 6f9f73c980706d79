-- uses: order_screening
SELECT order_id, standing_exp_date FROM order_proc JOIN order_screening ON order_id = order_proc_id WHERE unexpired
