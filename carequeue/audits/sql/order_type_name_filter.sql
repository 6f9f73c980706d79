-- uses: orders_in_scope
SELECT order_proc_id AS order_id, order_type_c, name AS order_type
FROM orders_in_scope
JOIN code_name ON code_set = 'order_type_c' AND code = order_type_c
-- The names of the order types that a site may also leave out.
WHERE rtrim(name, ' ') NOT IN ('Audiology', 'Card Rehab', 'Cardiac Cath', 'Cardiac Services')
