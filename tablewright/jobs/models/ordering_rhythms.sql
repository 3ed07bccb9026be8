WITH days AS (
    SELECT user_id, order_date, count(*) AS placed,
           (order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date))::DOUBLE AS gap
    FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id, order_date
)
SELECT user_id, sum(placed)::BIGINT AS order_count, count(*)::INT AS active_days, median(gap) AS median_gap,
       list_reduce(list(gap ORDER BY order_date) FILTER (gap IS NOT NULL),
                   lambda so_far, latest: 0.3::DOUBLE * latest + 0.7::DOUBLE * so_far) AS smoothed_gap
FROM days GROUP BY user_id
