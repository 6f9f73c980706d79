SELECT pat_id AS patient_id, coverage_id, filing_order,
    mem_eff_from_date::DATE
        + unnest(range(least(mem_eff_to_date::DATE, DATE '2024-06-30') - mem_eff_from_date::DATE + 1))::INT
        AS insured_day
FROM coverage_member
WHERE pat_id IS NOT NULL
