SELECT id, user_id, order_date, status, updated_at, batch_no
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
