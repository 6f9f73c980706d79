-- uses: referrals_with_bookings
WITH
    durations AS (
        SELECT
            rfl_class_c,
            coalesce(first_booked_at::DATE <= DATE '2024-06-30', false) AS is_booked,
            greatest(if(is_booked, first_booked_at::DATE, DATE '2024-06-30') - entry_date::DATE, 0)::INT AS wait_days
        FROM referrals_with_bookings
        WHERE entry_date::DATE <= DATE '2024-06-30'
    ),
    bookings AS (SELECT rfl_class_c, wait_days, count(*) AS booked FROM durations WHERE is_booked GROUP BY ALL),
    steps AS (
        SELECT b.rfl_class_c, b.wait_days, count(*) AS at_risk, b.booked
        FROM bookings b
        JOIN durations d ON d.rfl_class_c IS NOT DISTINCT FROM b.rfl_class_c AND d.wait_days >= b.wait_days
        GROUP BY ALL
    )
SELECT *, product(1 - booked / at_risk) OVER (PARTITION BY rfl_class_c ORDER BY wait_days) AS unbooked_share
FROM steps
