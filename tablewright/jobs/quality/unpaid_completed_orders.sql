SELECT * FROM (
    SELECT id AS order_id, user_id,
           (SELECT count(*) FROM raw_payments p WHERE p.order_id = o.id) AS payment_count,
           (SELECT sum(amount)::BIGINT FROM raw_payments p WHERE p.order_id = o.id) AS paid_cents
    FROM raw_orders o WHERE status = 'completed'
)
WHERE paid_cents IS NULL OR paid_cents <= 0
