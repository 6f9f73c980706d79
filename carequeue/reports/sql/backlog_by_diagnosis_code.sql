-- uses: unscheduled_orders, primary_diagnoses
WITH codes AS (
    SELECT encounter_csn_id, upper(trim(unnest(string_split(dx_code, ',')), ' ')) AS diagnosis_code
    FROM primary_diagnoses
)
SELECT
    diagnosis_code,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT order_id) FILTER (order_age > 90) AS orders_over_90
FROM unscheduled_orders
JOIN order_proc o ON o.order_proc_id = order_id
LEFT JOIN codes ON codes.encounter_csn_id = o.pat_enc_csn_id AND diagnosis_code <> ''
GROUP BY ALL
