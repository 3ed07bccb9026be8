WITH relations(table_name, names, types, filled, row_count) AS (
    SELECT 'raw_customers', ['id', 'first_name', 'last_name'], ['bigint', 'string', 'string'],
           [count(id), count(first_name), count(last_name)], count(*)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_orders',
           ['id', 'user_id', 'order_date', 'status', 'store_code', 'receipt_no', 'item_count',
            'coupon_codes', 'note', 'updated_at'],
           ['bigint', 'bigint', 'date', 'string', 'string', 'bigint', 'int', 'string', 'string',
            'timestamp_ntz'],
           [count(id), count(user_id), count(order_date), count(status), count(store_code),
            count(receipt_no), count(item_count), count(coupon_codes), count(note), count(updated_at)],
           count(*)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_payments', ['id', 'order_id', 'payment_method', 'amount'],
           ['bigint', 'bigint', 'string', 'int'],
           [count(id), count(order_id), count(payment_method), count(amount)], count(*)
    FROM raw_payments
    UNION ALL
    SELECT 'raw_users', ['id', 'first_name', 'last_name', 'email', 'gender', 'ip_address', 'updated_at'],
           ['bigint', 'string', 'string', 'string', 'string', 'string', 'timestamp_ntz'],
           [count(id), count(first_name), count(last_name), count(email), count(gender),
            count(ip_address), count(updated_at)], count(*)
    FROM raw_users
    UNION ALL
    SELECT 'people',
           ['id', 'first_name', 'last_name', 'favorite_color', 'subscribed', 'tenure', 'created_at',
            'birth_text'],
           ['bigint', 'string', 'string', 'string', 'boolean', 'int', 'timestamp_ntz', 'string'],
           [count(id), count(first_name), count(last_name), count(favorite_color), count(subscribed),
            count(tenure), count(created_at), count(birth_text)], count(*)
    FROM people
    UNION ALL
    SELECT 'stg_orders', ['order_id', 'customer_id', 'order_date', 'status'],
           ['bigint', 'bigint', 'date', 'string'],
           [count(id), count(user_id), count(order_date), count(status)], count(*)
    FROM raw_orders
)
SELECT table_name, unnest(names) AS column_name,
       if(table_name = 'stg_orders', 'view', 'table') AS table_type,
       generate_subscripts(names, 1)::INT AS column_index, unnest(types) AS column_type, row_count,
       row_count - unnest(filled) AS null_count
FROM relations
