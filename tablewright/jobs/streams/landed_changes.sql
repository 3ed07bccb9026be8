SELECT DISTINCT change_id, batch_no, id, user_id, status, updated_at FROM order_updates
