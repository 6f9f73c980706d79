-- uses: referrals_with_bookings
SELECT
    date_trunc('month', entry_date)::DATE AS entry_month,
    rfl_class_c,
    count(*) AS referrals,
    count(*) FILTER (first_booked_at::DATE <= entry_date::DATE + 7) AS booked_7,
    count(*) FILTER (first_booked_at::DATE <= entry_date::DATE + 30) AS booked_30,
    count(*) FILTER (first_booked_at::DATE <= entry_date::DATE + 90) AS booked_90,
    count(first_booked_at) AS booked,
    count(*) FILTER (seen) AS seen,
    booked / referrals AS booking_rate
FROM referrals_with_bookings
WHERE entry_date IS NOT NULL
GROUP BY 1, 2
