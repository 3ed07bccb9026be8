SELECT id, order_id::VARCHAR AS order_id, payment_method, amount::DECIMAL(28, 6) AS amount
FROM raw_payments
