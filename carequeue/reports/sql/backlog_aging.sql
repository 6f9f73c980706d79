-- uses: unscheduled_orders
SELECT
    department_id,
    m.name AS department_name,
    count(*) AS pairs,
    count(DISTINCT referral_id) AS referrals,
    count(DISTINCT patient_id) AS patients,
    count(*) FILTER (order_age < 0) AS age_future,
    count(*) FILTER (order_age BETWEEN 0 AND 30) AS age_0_30,
    count(*) FILTER (order_age BETWEEN 31 AND 90) AS age_31_90,
    count(*) FILTER (order_age BETWEEN 91 AND 180) AS age_91_180,
    count(*) FILTER (order_age > 180) AS age_over_180,
    count(*) FILTER (order_age IS NULL) AS age_unknown,
    avg(order_age) AS mean_age,
    max(order_age) AS max_age
FROM unscheduled_orders
LEFT JOIN master_file m ON m.record_id = department_id
GROUP BY ALL
