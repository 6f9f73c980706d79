SELECT
    order_proc_id AS order_id,
    lag(order_proc_id) OVER series AS previous_order_id,
    pat_id AS patient_id,
    proc_id AS procedure_id,
    (ordering_date::DATE - lag(ordering_date::DATE) OVER series)::INT AS days_apart,
    coalesce(pat_enc_csn_id = lag(pat_enc_csn_id) OVER series, false) AS same_encounter
FROM order_proc
WHERE pat_id IS NOT NULL AND proc_id IS NOT NULL AND ordering_date IS NOT NULL
WINDOW series AS (PARTITION BY pat_id, proc_id ORDER BY ordering_date::DATE, order_proc_id)
QUALIFY days_apart <= 30
