SELECT 'not_null' AS test_name, * FROM raw_payments WHERE amount IS NULL
UNION ALL
SELECT 'zero_amount', * FROM raw_payments WHERE amount = 0
UNION ALL
SELECT 'relationships', p.*
FROM raw_payments p ANTI JOIN raw_orders o ON o.id = p.order_id
WHERE p.order_id IS NOT NULL
