SELECT * FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_orders WHERE user_id = c.id)
  AND NOT EXISTS (SELECT 1 FROM order_updates WHERE user_id = c.id)
