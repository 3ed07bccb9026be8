SELECT id AS payment_id, order_id, payment_method, p.amount::DOUBLE / 100 AS amount, p.amount AS cents
FROM raw_payments p
