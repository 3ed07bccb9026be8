SELECT user_id, count(*) AS order_count, avg(count(*)) OVER () AS mean_orders
FROM raw_orders WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY order_count > mean_orders
