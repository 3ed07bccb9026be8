SELECT id, user_id, order_date, item_count, updated_at FROM raw_orders WHERE status = 'returned'
