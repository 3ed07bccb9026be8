SELECT 'raw_orders.user_id' AS tested, o.id AS child_id, user_id AS missing_key
FROM raw_orders o ANTI JOIN raw_customers c ON c.id = o.user_id WHERE user_id IS NOT NULL
UNION ALL
SELECT 'raw_payments.order_id', p.id, order_id
FROM raw_payments p ANTI JOIN raw_orders o ON o.id = p.order_id WHERE order_id IS NOT NULL
