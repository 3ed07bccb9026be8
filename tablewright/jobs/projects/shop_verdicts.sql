WITH own_ids AS (
    SELECT unnest(['stg_customers', 'customers']) AS model, 'customer_id' AS name, id FROM raw_customers
    UNION ALL SELECT unnest(['stg_orders', 'orders']), 'order_id', id FROM raw_orders
    UNION ALL SELECT 'stg_payments', 'payment_id', id FROM raw_payments
),
keyed(model, name) AS (
    VALUES ('stg_customers', 'customer_id'), ('customers', 'customer_id'), ('stg_orders', 'order_id'),
           ('orders', 'order_id'), ('stg_payments', 'payment_id')
),
methods(method) AS (VALUES ('credit_card'), ('coupon'), ('bank_transfer'), ('gift_card')),
results(model_name, column_name, test_name, failures) AS (
    SELECT model, name, 'unique', (
        SELECT count(*) FROM (
            SELECT id FROM own_ids WHERE model = keyed.model AND id IS NOT NULL
            GROUP BY id HAVING count(*) > 1))
    FROM keyed
    UNION ALL
    SELECT model, name, 'not_null',
           (SELECT count(*) FROM own_ids WHERE model = keyed.model AND id IS NULL)
    FROM keyed
    UNION ALL
    SELECT unnest(['stg_orders', 'orders']), 'status', 'accepted_values', count(DISTINCT status)
    FROM raw_orders
    WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
    UNION ALL
    SELECT 'stg_payments', 'payment_method', 'accepted_values', count(DISTINCT payment_method)
    FROM raw_payments WHERE payment_method NOT IN (SELECT method FROM methods)
    UNION ALL
    SELECT 'orders', 'customer_id', 'relationships', count(user_id)
    FROM raw_orders o ANTI JOIN raw_customers c ON c.id = o.user_id
    UNION ALL
    SELECT 'orders', 'customer_id', 'not_null', count(*) FROM raw_orders WHERE user_id IS NULL
    UNION ALL
    SELECT 'orders', 'amount', 'not_null', count(*)
    FROM raw_orders o ANTI JOIN raw_payments p ON p.order_id = o.id AND p.amount IS NOT NULL
    UNION ALL
    SELECT 'orders', method || '_amount', 'not_null', (
        SELECT count(*) FROM raw_orders o
        WHERE NOT EXISTS (
            SELECT 1 FROM raw_payments p
            WHERE p.order_id = o.id AND if(p.payment_method = method, p.amount, 0) IS NOT NULL))
    FROM methods
)
SELECT *, if(failures = 0, 'pass', 'error') AS verdict FROM results
