-- uses: unscheduled_orders
SELECT
    u.referral_id,
    u.order_id,
    u.patient_id,
    u.department_id,
    least(o.standing_exp_date::DATE, r.entry_date::DATE + 365) AS last_listed_day,
    (last_listed_day - DATE '2024-06-30')::INT AS days_left,
    if(o.standing_exp_date::DATE <= r.entry_date::DATE + 365, 'order_expires', 'referral_ages_out') AS cause
FROM unscheduled_orders u
JOIN referral r ON r.referral_id = u.referral_id
JOIN order_proc o ON o.order_proc_id = u.order_id
WHERE days_left <= 30
