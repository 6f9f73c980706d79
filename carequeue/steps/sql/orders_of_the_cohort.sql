-- uses: referred_scoped_orders
SELECT DISTINCT order_id, procedure_id, order_date FROM referred_scoped_orders
