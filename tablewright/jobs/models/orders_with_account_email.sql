SELECT o.id AS order_id, user_id, email FROM raw_orders o LEFT JOIN raw_users u ON u.id = o.user_id
