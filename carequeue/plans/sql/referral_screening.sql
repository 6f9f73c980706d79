-- uses: handled_statuses
SELECT *, recent AND living AND status_open AS eligible
FROM (
    SELECT
        r.referral_id,
        coalesce(r.entry_date::DATE >= DATE '2024-06-30' - 365, false) AS recent,
        coalesce(p.pat_living_stat_c <> 2, false) AS living,
        coalesce(rtrim(s.name, ' ') NOT IN (SELECT status FROM handled_statuses), false) AS status_open
    FROM referral r
    LEFT JOIN patient p ON p.pat_id = r.pat_id
    LEFT JOIN code_name s ON s.code_set = 'sched_status_c' AND s.code = r.sched_status_c
)
