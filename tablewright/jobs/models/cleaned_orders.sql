SELECT id,
       CASE WHEN status IN ('placed', 'shipped') THEN 'open'
            WHEN status = 'completed' THEN 'done'
            WHEN status IN ('return_pending', 'returned') THEN 'return'
            ELSE 'other'
       END AS status_group,
       if(store_code != '', store_code, 'unknown') AS store, nullif(coupon_codes, '') AS coupons,
       coalesce(item_count, 0) AS item_total, coalesce(updated_at, order_date::TIMESTAMP) AS last_seen
FROM raw_orders
