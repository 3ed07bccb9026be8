SELECT tested, status AS bad_value, count(*) AS n_records
FROM (
    SELECT 'raw_orders.status' AS tested, status FROM raw_orders
    UNION ALL SELECT 'order_updates.status', status FROM order_updates
)
WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY tested, status
UNION ALL
SELECT 'raw_payments.payment_method', payment_method, count(*) FROM raw_payments
WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
GROUP BY payment_method
