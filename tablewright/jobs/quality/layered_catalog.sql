WITH relations(table_schema, table_name, names, types, filled, row_count) AS (
    SELECT 'raw', 'customers', ['id', 'first_name', 'last_name'], ['bigint', 'string', 'string'],
           [count(id), count(first_name), count(last_name)], count(*)
    FROM raw_customers
    UNION ALL
    SELECT 'raw', 'orders',
           ['id', 'user_id', 'order_date', 'status', 'store_code', 'receipt_no', 'item_count',
            'coupon_codes', 'note', 'updated_at'],
           ['bigint', 'bigint', 'date', 'string', 'string', 'bigint', 'int', 'string', 'string',
            'timestamp_ntz'],
           [count(id), count(user_id), count(order_date), count(status), count(store_code),
            count(receipt_no), count(item_count), count(coupon_codes), count(note), count(updated_at)],
           count(*)
    FROM raw_orders
    UNION ALL
    SELECT 'raw', 'payments', ['id', 'order_id', 'payment_method', 'amount'],
           ['bigint', 'bigint', 'string', 'int'],
           [count(id), count(order_id), count(payment_method), count(amount)], count(*)
    FROM raw_payments
    UNION ALL
    SELECT 'reporting', 'customers',
           ['id', 'first_name', 'last_name', 'email', 'gender', 'ip_address', 'updated_at'],
           ['bigint', 'string', 'string', 'string', 'string', 'string', 'timestamp_ntz'],
           [count(id), count(first_name), count(last_name), count(email), count(gender),
            count(ip_address), count(updated_at)], count(*)
    FROM raw_users
    UNION ALL
    SELECT 'reporting', 'orders', ['order_id', 'customer_id', 'order_date'], ['bigint', 'bigint', 'date'],
           [count(id), count(user_id), count(order_date)], count(*)
    FROM raw_orders WHERE status = 'completed'
)
SELECT table_schema, table_name, unnest(names) AS column_name,
       if(table_schema = 'reporting' AND table_name = 'orders', 'view', 'table') AS table_type,
       generate_subscripts(names, 1)::INT AS column_index, unnest(types) AS column_type, row_count,
       row_count - unnest(filled) AS null_count
FROM relations
