SELECT date_trunc('month', order_date)::DATE AS order_month, id, user_id, order_date, status, batch_no
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
QUALIFY rank() OVER (PARTITION BY order_month ORDER BY batch_no IS NULL) = 1
