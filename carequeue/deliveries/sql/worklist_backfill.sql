-- uses: referral_screening, order_screening, linked_pairs
WITH
    runs AS (
        SELECT last_day(range::DATE) AS run_date FROM range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH)
    ),
    known AS (
        SELECT run_date, referral_id, bool_and(contact_date IS NOT NULL) AS all_dated
        FROM runs
        JOIN sched_appt ON appt_made_dttm IS NULL OR appt_made_dttm::DATE <= run_date
        GROUP BY ALL
    )
SELECT runs.run_date, r.referral_id, l.order_id, r.pat_id AS patient_id,
    (runs.run_date - o.ordering_date::DATE)::INT AS order_age
FROM referral r
JOIN referral_screening rs ON rs.referral_id = r.referral_id AND living AND status_open
JOIN linked_pairs l ON l.referral_id = r.referral_id
JOIN order_proc o ON o.order_proc_id = l.order_id
JOIN order_screening os ON os.order_id = l.order_id AND type_ok AND class_ok AND category_ok
JOIN runs ON r.entry_date::DATE BETWEEN runs.run_date - 365 AND runs.run_date
ANTI JOIN known k ON k.run_date = runs.run_date AND k.referral_id = r.referral_id AND k.all_dated
WHERE o.standing_exp_date IS NULL OR o.standing_exp_date >= runs.run_date
