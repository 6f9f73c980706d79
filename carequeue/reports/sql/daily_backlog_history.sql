-- uses: referrals_with_bookings
WITH days AS (
    SELECT
        refd_to_dept_id AS department_id,
        entry_date::DATE AS start_day,
        coalesce(least(first_booked_at::DATE, close_date::DATE), 'infinity') AS end_day,
        DATE '2023-07-01' + unnest(range(366))::INT AS backlog_day
    FROM referrals_with_bookings
)
SELECT
    department_id,
    backlog_day,
    count(*) FILTER (today) AS waiting,
    count(*) FILTER (today AND NOT yesterday) AS started,
    count(*) FILTER (yesterday AND NOT today) AS ended
FROM (
    SELECT *,
        start_day <= backlog_day AND backlog_day < end_day AS today,
        start_day <= backlog_day - 1 AND backlog_day - 1 < end_day AS yesterday
    FROM days
)
GROUP BY ALL
