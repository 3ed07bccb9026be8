WITH counted AS (
    SELECT store_code, order_date, count(*) AS orders FROM raw_orders WHERE order_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT store_code, max(order_date) AS last_day,
           unnest(generate_series(min(order_date), max(order_date) + 7, INTERVAL 1 DAY))::DATE AS metric_day
    FROM counted GROUP BY store_code
),
daily AS (
    SELECT c.store_code, metric_day, if(metric_day <= last_day, coalesce(orders, 0), NULL) AS order_count
    FROM calendar c LEFT JOIN counted o ON o.store_code IS NOT DISTINCT FROM c.store_code AND order_date = metric_day
),
seasons AS (
    SELECT *, list(order_count::DOUBLE) OVER (
        PARTITION BY store_code, dayofweek(metric_day) ORDER BY metric_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM daily
)
SELECT store_code, metric_day, order_count,
       list_reduce(earlier, lambda expected, seen: 0.3::DOUBLE * seen + 0.7::DOUBLE * expected) AS forecast
FROM seasons
