-- The latest state of every order.
SELECT id AS order_id, user_id AS customer_id, order_date, status, updated_at
FROM {raw_orders}
WHERE id IS NOT NULL
