-- uses: referral_screening, order_screening, linked_pairs, awaiting_scheduling, unscheduled_orders
WITH
    switches AS (
        SELECT unnest([
            'none', 'recent', 'living', 'status_open', 'type_ok', 'class_ok', 'category_ok', 'unexpired', 'all'
        ]) AS switched_off
    ),
    candidates AS (
        SELECT *
        FROM awaiting_scheduling
        JOIN referral_screening USING (referral_id)
        JOIN linked_pairs USING (referral_id)
        JOIN order_screening USING (order_id)
    )
SELECT
    switched_off,
    count(order_id) AS pairs,
    count(DISTINCT referral_id) AS referrals,
    count(DISTINCT pat_id) AS patients,
    count(order_id) - (SELECT count(*) FROM unscheduled_orders) AS extra_pairs
FROM switches
LEFT JOIN candidates ON switched_off = 'all' OR (
    (recent OR switched_off = 'recent')
    AND (living OR switched_off = 'living')
    AND (status_open OR switched_off = 'status_open')
    AND (type_ok OR switched_off = 'type_ok')
    AND (class_ok OR switched_off = 'class_ok')
    AND (category_ok OR switched_off = 'category_ok')
    AND (unexpired OR switched_off = 'unexpired')
)
GROUP BY 1
