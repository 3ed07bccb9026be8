SELECT * FROM raw_payments
ORDER BY amount DESC NULLS LAST, id NULLS LAST, order_id NULLS LAST, payment_method NULLS LAST
LIMIT 100
