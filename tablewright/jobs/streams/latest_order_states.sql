SELECT id, user_id, order_date, status, coupon_codes, updated_at, change_id
FROM order_updates WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
