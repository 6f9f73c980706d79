SELECT
    o.order_proc_id AS order_id,
    count(DISTINCT m.coverage_id) OVER (PARTITION BY o.order_proc_id) AS active_coverages,
    m.coverage_id,
    m.filing_order,
    c.payor_id
FROM order_proc o
LEFT JOIN coverage_member m
    ON m.pat_id = o.pat_id
    AND o.ordering_date::DATE BETWEEN m.mem_eff_from_date::DATE AND coalesce(m.mem_eff_to_date::DATE, 'infinity')
LEFT JOIN coverage c ON c.coverage_id = m.coverage_id
QUALIFY row_number() OVER (
    PARTITION BY o.order_proc_id ORDER BY m.filing_order NULLS LAST, m.mem_eff_from_date::DATE DESC, m.coverage_id
) = 1
