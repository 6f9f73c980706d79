-- uses: open_or_recent_spans
SELECT DISTINCT *, row_number() OVER (
    PARTITION BY patient_id, coverage_id
    ORDER BY span_end NULLS FIRST, filing_order DESC NULLS LAST, span_start NULLS FIRST
)::INT AS rn
FROM open_or_recent_spans
