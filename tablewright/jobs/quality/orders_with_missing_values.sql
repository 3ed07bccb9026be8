WITH tested AS (SELECT id, user_id, order_date, status FROM raw_orders)
SELECT 'id' AS column_name, * FROM tested WHERE id IS NULL
UNION ALL SELECT 'user_id', * FROM tested WHERE user_id IS NULL
UNION ALL SELECT 'order_date', * FROM tested WHERE order_date IS NULL
UNION ALL SELECT 'status', * FROM tested WHERE status IS NULL
