-- uses: referral_waits
SELECT
    refd_to_dept_id AS department_id,
    date_trunc('quarter', entry_date)::DATE AS entry_quarter,
    count(*) AS referrals,
    avg(wait_days) AS mean_wait,
    list(wait_days ORDER BY wait_days)[(count(*) + 1) // 2] AS median_wait,
    list(wait_days ORDER BY wait_days)[(9 * count(*) + 9) // 10] AS p90_wait,
    max(wait_days) AS max_wait
FROM referral_waits
GROUP BY 1, 2
