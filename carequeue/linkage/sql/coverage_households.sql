WITH RECURSIVE
    insured AS (
        SELECT DISTINCT pat_id, coverage_id
        FROM coverage_member
        SEMI JOIN patient USING (pat_id)
        WHERE mem_eff_to_date IS NULL OR mem_eff_to_date >= DATE '2023-07-01'
    ),
    reach (pat_id, other_id) AS (
        SELECT pat_id, pat_id FROM patient
        UNION
        SELECT reach.pat_id, there.pat_id
        FROM reach
        JOIN insured here ON here.pat_id = other_id
        JOIN insured there ON there.coverage_id = here.coverage_id
    )
SELECT reach.pat_id, min(other_id) AS household_id, count(DISTINCT other_id) AS members,
    count(DISTINCT coverage_id) AS coverages
FROM reach
LEFT JOIN insured ON insured.pat_id = other_id
GROUP BY 1
