SELECT coverage_id, pat_id AS patient_id, mem_eff_from_date AS span_start, mem_eff_to_date AS span_end, filing_order
FROM coverage_member
