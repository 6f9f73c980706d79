-- uses: referral_screening, order_screening, linked_pairs, unscheduled_orders
WITH
    steps (step, rule) AS (
        VALUES (1, 'all'), (2, 'recent'), (3, 'living'), (4, 'status_open'), (5, 'has_order_link'),
            (6, 'order_in_scope'), (7, 'unscheduled')
    ),
    progress AS (
        SELECT referral_id, pat_id,
            CASE
                WHEN NOT recent THEN 1
                WHEN NOT living THEN 2
                WHEN NOT status_open THEN 3
                WHEN referral_id NOT IN (SELECT referral_id FROM referral_link WHERE kind = 'order') THEN 4
                WHEN referral_id NOT IN (
                    SELECT referral_id FROM linked_pairs JOIN order_screening USING (order_id) WHERE in_scope
                ) THEN 5
                WHEN referral_id NOT IN (SELECT referral_id FROM unscheduled_orders) THEN 6
                ELSE 7
            END AS reached
        FROM referral
        JOIN referral_screening USING (referral_id)
    ),
    counts AS (
        SELECT step, rule, count(referral_id) AS referrals, count(DISTINCT pat_id) AS patients
        FROM steps
        LEFT JOIN progress ON reached >= step
        GROUP BY ALL
    )
SELECT *, coalesce(lag(referrals) OVER (ORDER BY step) - referrals, 0) AS removed FROM counts
