SELECT id, user_id, status, updated_at, status IN ('return_pending', 'returned') AS is_return
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
