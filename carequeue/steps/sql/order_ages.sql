SELECT order_proc_id AS order_id, ordering_date::DATE AS order_date,
    date_diff('day', ordering_date, TIMESTAMP '2024-06-30')::INT AS order_age
FROM order_proc
