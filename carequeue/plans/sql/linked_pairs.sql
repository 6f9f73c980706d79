SELECT DISTINCT referral_id, order_id FROM referral_link WHERE kind = 'order' AND order_id IS NOT NULL
