-- uses: unscheduled_orders
SELECT
    department_id,
    row_number() OVER (PARTITION BY department_id ORDER BY max(order_age) DESC NULLS LAST, referral_id)::INT
        AS queue_position,
    referral_id,
    patient_id,
    count(*) AS order_count,
    max(order_age) AS max_age
FROM unscheduled_orders
GROUP BY department_id, referral_id, patient_id
QUALIFY queue_position <= 25
