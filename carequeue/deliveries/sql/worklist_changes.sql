-- uses: worklist_backfill
WITH changed AS (
    SELECT referral_id, order_id, max(run_date) AS listed_on
    FROM worklist_backfill
    WHERE run_date >= DATE '2024-05-31'
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT c.referral_id, c.order_id, r.pat_id AS patient_id,
    CASE
        WHEN listed_on = DATE '2024-06-30' THEN 'added'
        WHEN r.entry_date < DATE '2023-07-01' THEN 'aged_out'
        WHEN o.standing_exp_date < DATE '2024-06-30' THEN 'expired'
        ELSE 'scheduled'
    END AS change_kind
FROM changed c
JOIN referral r ON r.referral_id = c.referral_id
JOIN order_proc o ON o.order_proc_id = c.order_id
