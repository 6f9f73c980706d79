-- uses: referrals_with_bookings, unscheduled_orders
SELECT
    refd_to_dept_id AS department_id,
    count(*) FILTER (referral_id IN (SELECT referral_id FROM unscheduled_orders)) AS listed,
    count(*) FILTER (entry_date::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') / 13 AS weekly_entries,
    count(*) FILTER (first_booked_at::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') / 13 AS weekly_bookings,
    count(*) FILTER (referral_id IN (SELECT referral_id FROM unscheduled_orders)) / nullif(weekly_bookings, 0)
        AS weeks_of_work
FROM referrals_with_bookings
GROUP BY 1
HAVING bool_or(referral_id IN (SELECT referral_id FROM unscheduled_orders))
