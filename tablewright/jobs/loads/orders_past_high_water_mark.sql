SELECT id, user_id, order_date, status, updated_at, NULL::INT AS batch_no FROM raw_orders
UNION ALL
SELECT id, user_id, order_date, status, updated_at, batch_no FROM order_updates u
WHERE updated_at > (SELECT max(updated_at) FROM raw_orders)
  AND (updated_at > (SELECT max(updated_at) FROM order_updates WHERE batch_no < u.batch_no)) IS NOT FALSE
