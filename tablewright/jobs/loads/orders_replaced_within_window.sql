SELECT id, user_id, order_date, status, updated_at, batch_no
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
QUALIFY rank() OVER (PARTITION BY id ORDER BY batch_no DESC NULLS LAST) = 1
     OR (order_date >= DATE '2025-06-01' AND status != 'returned') IS NOT TRUE
