WITH used AS (
    FROM (SELECT COLUMNS('_c$') FROM (SELECT * EXCLUDE (pat_living_stat_c) FROM patient))
        UNPIVOT INCLUDE NULLS (code FOR code_set IN (COLUMNS(*)))
    UNION ALL FROM (SELECT COLUMNS('_c$') FROM (SELECT * EXCLUDE (order_class_c) FROM order_proc))
        UNPIVOT INCLUDE NULLS (code FOR code_set IN (COLUMNS(*)))
    UNION ALL FROM (SELECT COLUMNS('_c$') FROM referral) UNPIVOT INCLUDE NULLS (code FOR code_set IN (COLUMNS(*)))
    UNION ALL SELECT 'adt_pat_class_c', adt_pat_class_c FROM pat_enc
    UNION ALL SELECT 'appt_status_c', appt_status_c FROM sched_appt
)
SELECT used.code_set, used.code, n.name, n.code IS NOT NULL AS known, count(*) AS row_count
FROM used
LEFT JOIN code_name n ON n.code_set = used.code_set AND n.code = used.code
GROUP BY ALL
