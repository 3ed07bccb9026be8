SELECT id AS order_id, user_id AS customer_id, order_date, status
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
WHERE status IN ('placed', 'shipped', 'return_pending')
