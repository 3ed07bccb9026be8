SELECT id, user_id, store_code, order_date
FROM raw_orders SEMI JOIN order_updates USING (user_id, store_code)
