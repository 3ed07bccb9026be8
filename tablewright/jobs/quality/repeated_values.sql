SELECT tested, bad_value, count(*) AS n_records
FROM (
    SELECT 'raw_customers.id' AS tested, id::VARCHAR AS bad_value FROM raw_customers
    UNION ALL SELECT 'raw_orders.id', id::VARCHAR FROM raw_orders
    UNION ALL SELECT 'raw_payments.id', id::VARCHAR FROM raw_payments
    UNION ALL SELECT 'raw_users.email', email FROM raw_users
)
WHERE bad_value IS NOT NULL
GROUP BY tested, bad_value HAVING count(*) > 1
