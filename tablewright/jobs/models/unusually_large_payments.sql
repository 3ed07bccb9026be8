SELECT o.id AS order_id, user_id, item_count, p.id AS payment_id, amount
FROM raw_orders o JOIN raw_payments p ON p.order_id = o.id AND amount > 1000 * item_count::BIGINT
