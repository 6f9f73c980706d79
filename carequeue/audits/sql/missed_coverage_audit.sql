-- uses: unscheduled_orders, ranked_coverage
WITH
    linked AS (
        SELECT u.*, l.cvg_id AS coverage_id
        FROM unscheduled_orders u
        LEFT JOIN referral_link l ON l.referral_id = u.referral_id AND l.kind = 'coverage' AND l.line = 1
    ),
    ranks AS (
        SELECT referral_id, order_id, min(rn) AS best_rank
        FROM linked
        JOIN ranked_coverage USING (patient_id, coverage_id)
        WHERE order_date::TIMESTAMP
            BETWEEN insurance_1_effective_date AND coalesce(insurance_1_expiration_date, 'infinity')
        GROUP BY ALL
    )
SELECT
    referral_id,
    order_id,
    CASE
        WHEN count(linked.coverage_id) = 0 THEN 'no_coverage_link'
        WHEN order_date IS NULL THEN 'no_order_date'
        WHEN best_rank = 1 THEN 'shown'
        WHEN best_rank > 1 THEN 'lower_rank'
        WHEN bool_or(order_date::TIMESTAMP BETWEEN mem_eff_from_date AND mem_eff_to_date) THEN 'ended_long_ago'
        WHEN count(m.coverage_id) > 0 THEN 'outside_spans'
        ELSE 'not_a_member'
    END AS verdict
FROM linked
LEFT JOIN ranks USING (referral_id, order_id)
LEFT JOIN coverage_member m ON m.coverage_id = linked.coverage_id AND m.pat_id = linked.patient_id
GROUP BY referral_id, order_id, order_date, best_rank
