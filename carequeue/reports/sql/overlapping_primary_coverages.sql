-- uses: insured_days
WITH billed_first AS (SELECT DISTINCT * FROM insured_days WHERE filing_order = 1)
SELECT patient_id, a.coverage_id AS coverage_id_a, b.coverage_id AS coverage_id_b,
    min(insured_day) AS first_day, max(insured_day) AS last_day, count(*) AS shared_days
FROM billed_first a
JOIN billed_first b USING (patient_id, insured_day)
WHERE a.coverage_id < b.coverage_id
GROUP BY ALL
