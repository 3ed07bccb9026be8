SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status, paid.* EXCLUDE (order_id)
FROM raw_orders o
LEFT JOIN (
    SELECT order_id,
           sum(if(payment_method = 'credit_card', amount, 0))::DOUBLE / 100 AS credit_card_amount,
           sum(if(payment_method = 'coupon', amount, 0))::DOUBLE / 100 AS coupon_amount,
           sum(if(payment_method = 'bank_transfer', amount, 0))::DOUBLE / 100 AS bank_transfer_amount,
           sum(if(payment_method = 'gift_card', amount, 0))::DOUBLE / 100 AS gift_card_amount,
           sum(amount)::DOUBLE / 100 AS amount
    FROM raw_payments GROUP BY order_id
) paid ON paid.order_id = o.id
