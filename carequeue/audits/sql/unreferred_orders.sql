-- uses: orders_in_scope, linked_pairs
SELECT
    order_proc_id AS order_id,
    pat_id AS patient_id,
    proc_id AS procedure_id,
    authrzing_dept_id AS department_id,
    (DATE '2024-06-30' - ordering_date::DATE)::INT AS order_age,
    order_proc_id IN (SELECT order_id FROM linked_pairs) AS dangling_link
FROM orders_in_scope
WHERE order_proc_id NOT IN (SELECT order_id FROM linked_pairs JOIN referral USING (referral_id))
