SELECT id, updated_at, updated_at + INTERVAL 1 HOUR AS next_hour,
       updated_at - INTERVAL 7 DAY AS week_before, updated_at + INTERVAL 1 MONTH AS next_month,
       updated_at + INTERVAL 1 YEAR AS next_year
FROM raw_orders
