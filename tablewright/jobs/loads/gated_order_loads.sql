WITH judged AS (
    SELECT batch_no, count(*) AS batch_rows,
           count(*) FILTER (id IS NULL
               OR status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')) AS failures,
           CASE WHEN failures = 0 THEN 'pass' WHEN failures * 20 > batch_rows THEN 'error' ELSE 'warn' END AS verdict
    FROM order_updates GROUP BY batch_no
),
deliveries AS (
    SELECT batch_no, count(*) - lag(count(*), 1, 0) OVER (PARTITION BY id ORDER BY batch_no NULLS FIRST) AS growth
    FROM (SELECT id, batch_no FROM order_updates JOIN judged USING (batch_no) WHERE verdict != 'error'
          UNION ALL SELECT id, NULL FROM raw_orders)
    GROUP BY id, batch_no
)
SELECT *, (SELECT coalesce(sum(growth), 0)::BIGINT FROM deliveries d
           WHERE d.batch_no IS NULL OR d.batch_no <= judged.batch_no) AS target_rows
FROM judged
