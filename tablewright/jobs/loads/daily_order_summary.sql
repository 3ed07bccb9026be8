WITH changed AS (
    SELECT id, user_id, order_date, status FROM order_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_no DESC, updated_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT order_date, status, count(*) AS order_count, count(DISTINCT user_id) AS customer_count
FROM (
    SELECT id, user_id, order_date, status FROM raw_orders ANTI JOIN changed USING (id)
    UNION ALL SELECT * FROM changed
)
GROUP BY order_date, status
