-- uses: linked_pairs, first_span_of_each_membership
SELECT DISTINCT r.referral_id, p.order_id, l.cvg_id AS coverage_id, o.ordering_date::DATE AS order_date, span_start,
    span_end
FROM referral r
JOIN referral_link l ON l.referral_id = r.referral_id AND l.kind = 'coverage' AND l.line = 1
JOIN linked_pairs p ON p.referral_id = r.referral_id
JOIN order_proc o ON o.order_proc_id = p.order_id
LEFT JOIN first_span_of_each_membership s
    ON s.patient_id = r.pat_id AND s.coverage_id = l.cvg_id
    AND date_trunc('day', o.ordering_date) BETWEEN span_start AND coalesce(span_end, 'infinity')
