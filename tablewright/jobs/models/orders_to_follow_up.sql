SELECT id, user_id, order_date, status, item_count FROM raw_orders
WHERE user_id IS NOT NULL
  AND coalesce(status, 'placed') IN ('placed', 'shipped', 'return_pending')
  AND (order_date < DATE '2025-06-01' OR item_count >= 5)
