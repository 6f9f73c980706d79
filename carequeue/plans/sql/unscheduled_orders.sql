-- uses: eligible_referrals, orders_in_scope, linked_pairs, awaiting_scheduling
SELECT
    r.referral_id,
    l.order_id,
    r.pat_id AS patient_id,
    r.refd_to_dept_id AS department_id,
    o.ordering_date::DATE AS order_date,
    (DATE '2024-06-30' - o.ordering_date::DATE)::INT AS order_age
FROM eligible_referrals r
JOIN linked_pairs l ON l.referral_id = r.referral_id
JOIN orders_in_scope o ON o.order_proc_id = l.order_id
WHERE r.referral_id IN (SELECT referral_id FROM awaiting_scheduling)
