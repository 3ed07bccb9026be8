SELECT store_code, count(*) AS order_count, count(user_id) AS identified_count,
       min(order_date) AS first_order, max(order_date) AS most_recent_order,
       sum(item_count)::BIGINT AS item_total
FROM raw_orders GROUP BY store_code
