-- uses: insured_days
WITH
    runs AS (
        SELECT *, insured_day - dense_rank() OVER (PARTITION BY patient_id ORDER BY insured_day)::INT AS run
        FROM insured_days
    ),
    periods AS (
        SELECT patient_id, min(insured_day) AS period_start, max(insured_day) AS period_end,
            count(DISTINCT insured_day)::INT AS insured_days, count(DISTINCT coverage_id) AS coverages
        FROM runs
        GROUP BY patient_id, run
    )
SELECT *, (period_start - lag(period_end) OVER (PARTITION BY patient_id ORDER BY period_start) - 1)::INT AS gap_days
FROM periods
