WITH changed AS (
    SELECT id, user_id, order_date FROM order_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_no DESC, updated_at DESC NULLS LAST, change_id DESC) = 1
),
current_orders AS (
    SELECT id, user_id, order_date FROM raw_orders ANTI JOIN changed USING (id)
    UNION ALL SELECT * FROM changed
),
history AS (
    SELECT user_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
           count(id) AS number_of_orders
    FROM current_orders GROUP BY user_id
),
spent AS (
    SELECT o.user_id, sum(p.amount) AS cents
    FROM current_orders o JOIN raw_payments p ON p.order_id = o.id
    GROUP BY o.user_id
)
SELECT c.id AS customer_id, first_order, most_recent_order, number_of_orders,
       cents::DOUBLE / 100 AS customer_lifetime_value
FROM raw_customers c
LEFT JOIN history ON history.user_id = c.id
LEFT JOIN spent ON spent.user_id = c.id
