-- uses: unscheduled_orders, scoped_orders
SELECT
    CASE grouping(region, campus, location)
        WHEN 0 THEN 'location' WHEN 1 THEN 'campus' WHEN 3 THEN 'region' ELSE 'total'
    END AS level,
    region,
    campus,
    location,
    count(*) AS pairs,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT patient_id) AS patients,
    avg(order_age) AS mean_age
FROM unscheduled_orders
JOIN (SELECT DISTINCT order_id, region, campus, location FROM scoped_orders) USING (order_id)
GROUP BY ROLLUP (region, campus, location)
