-- uses: scoped_orders, referral_cohort
SELECT * FROM scoped_orders SEMI JOIN referral_cohort USING (order_id)
