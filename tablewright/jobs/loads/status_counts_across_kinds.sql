SELECT stage, status, if(stage IN (1, 3), 'view', 'table') AS kind, count(*) AS row_count
FROM (
    SELECT unnest([1, 2, 3, 4]) AS stage, status FROM raw_orders
    UNION ALL SELECT unnest([3, 4]), status FROM order_updates
)
GROUP BY stage, status
