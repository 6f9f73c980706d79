-- uses: linked_pairs, referrals_with_bookings
WITH flows AS (
    SELECT
        m.rev_loc_id AS from_location_id,
        refd_to_loc_pos_id AS to_location_id,
        count(DISTINCT referral_id) AS referrals,
        count(DISTINCT referral_id) FILTER (has_dated) AS with_appointment
    FROM referrals_with_bookings
    JOIN linked_pairs USING (referral_id)
    JOIN order_proc o ON o.order_proc_id = order_id
    LEFT JOIN master_file m ON m.record_id = o.pat_loc_id
    GROUP BY ALL
)
SELECT *, referrals / sum(referrals) OVER (PARTITION BY from_location_id) AS origin_share FROM flows
