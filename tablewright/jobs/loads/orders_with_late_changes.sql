WITH candidates AS (
    FROM order_updates u
    WHERE id IS NOT NULL
      AND updated_at > (SELECT max(updated_at) - INTERVAL 7 DAY FROM raw_orders)
      AND (updated_at > (SELECT max(updated_at) - INTERVAL 7 DAY FROM order_updates
                         WHERE id IS NOT NULL AND batch_no < u.batch_no)) IS NOT FALSE
),
taken AS (
    SELECT id, user_id, order_date, status, updated_at, batch_no FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = c.id AND o.updated_at > c.updated_at)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, batch_no DESC, change_id DESC) = 1
)
SELECT * FROM taken
UNION ALL
SELECT id, user_id, order_date, status, updated_at, NULL FROM raw_orders ANTI JOIN taken USING (id)
