-- uses: unscheduled_orders
SELECT referral_id, order_id, patient_id, order_age,
    DATE '2024-06-30' AS first_seen, DATE '2024-06-30' AS last_seen, 1 AS times_seen, true AS active
FROM unscheduled_orders
