-- uses: worklist_backfill
WITH listed AS (
    SELECT DISTINCT
        w.run_date,
        w.referral_id,
        r.refd_to_dept_id AS department_id,
        EXISTS (
            SELECT 1
            FROM sched_appt a
            WHERE a.referral_id = w.referral_id
                AND a.contact_date IS NOT NULL
                AND a.appt_made_dttm::DATE BETWEEN w.run_date + 1 AND w.run_date + 30
        ) AS is_recovered
    FROM worklist_backfill w
    JOIN referral r ON r.referral_id = w.referral_id
    WHERE w.run_date <= DATE '2024-05-31'
)
SELECT run_date, department_id, count(*) AS listed, count(*) FILTER (is_recovered) AS recovered,
    recovered / count(*) AS recovery_rate
FROM listed
GROUP BY 1, 2
