SELECT 'keyless' AS model_name, change_id, batch_no, id, user_id, status, updated_at FROM order_updates
UNION ALL
SELECT 'keyed', change_id, batch_no, id, user_id, status, updated_at FROM order_updates
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id)
