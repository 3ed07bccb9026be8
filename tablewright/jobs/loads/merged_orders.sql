WITH newest AS (
    SELECT id, user_id, order_date, status, coupon_codes, updated_at, batch_no FROM order_updates
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_no DESC, updated_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT n.* FROM newest n LEFT JOIN raw_orders o ON o.id IS NOT DISTINCT FROM n.id
UNION ALL
SELECT o.id, o.user_id, o.order_date, o.status, o.coupon_codes, o.updated_at, NULL
FROM raw_orders o ANTI JOIN newest n ON o.id IS NOT DISTINCT FROM n.id
