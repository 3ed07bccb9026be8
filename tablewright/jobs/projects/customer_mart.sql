WITH history AS (
    SELECT user_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
           count(id) AS number_of_orders
    FROM raw_orders GROUP BY user_id
),
spent AS (
    SELECT o.user_id, sum(p.amount) AS cents
    FROM raw_orders o JOIN raw_payments p ON p.order_id = o.id
    GROUP BY o.user_id
)
SELECT c.id AS customer_id, c.first_name, c.last_name, first_order, most_recent_order,
       number_of_orders, cents::DOUBLE / 100 AS customer_lifetime_value
FROM raw_customers c
LEFT JOIN history ON history.user_id = c.id
LEFT JOIN spent ON spent.user_id = c.id
