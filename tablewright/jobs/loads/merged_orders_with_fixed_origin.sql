WITH winners AS (
    FROM order_updates
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_no ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
),
origins AS (
    FROM (FROM raw_orders UNION ALL BY NAME FROM winners)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY batch_no NULLS FIRST) = 1
),
newest AS (FROM winners QUALIFY rank() OVER (PARTITION BY id ORDER BY batch_no DESC) = 1)
SELECT o.id, o.user_id, o.order_date, n.status, n.coupon_codes, n.updated_at, n.batch_no
FROM origins o JOIN newest n ON o.id IS NOT DISTINCT FROM n.id
UNION ALL
SELECT o.id, o.user_id, o.order_date, o.status, o.coupon_codes, o.updated_at, NULL
FROM raw_orders o ANTI JOIN newest n ON o.id IS NOT DISTINCT FROM n.id
