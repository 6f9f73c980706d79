-- uses: linked_pairs, referrals_with_bookings
WITH providers AS (
    SELECT
        o.authrzing_prov_id AS provider_id,
        m.name AS provider_name,
        count(DISTINCT referral_id) AS referrals,
        count(DISTINCT referral_id) FILTER (rfl_class_c = 2) AS outgoing,
        count(DISTINCT referral_id) FILTER (rfl_class_c IS DISTINCT FROM 2 AND NOT has_dated) AS undated
    FROM referrals_with_bookings
    JOIN linked_pairs USING (referral_id)
    JOIN order_proc o ON o.order_proc_id = order_id AND o.authrzing_prov_id IS NOT NULL
    LEFT JOIN master_file m ON m.record_id = o.authrzing_prov_id
    GROUP BY ALL
)
SELECT *, (outgoing + undated) / referrals AS leakage_rate,
    rank() OVER (ORDER BY outgoing + undated DESC)::INT AS leakage_rank
FROM providers
