-- uses: orders_in_scope
SELECT order_proc_id AS order_id, standing_exp_date FROM orders_in_scope
