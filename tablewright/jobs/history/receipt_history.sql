WITH placed AS (
    SELECT coalesce(store_code, 'online') || '-' || receipt_no AS receipt_key,
           coalesce(updated_at, order_date::TIMESTAMP) AS start, status, batch_no
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
),
winners AS (
    FROM placed WHERE receipt_key IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_key, batch_no ORDER BY start DESC, status DESC NULLS LAST) = 1
),
versions AS (
    FROM winners
    QUALIFY coalesce(start > max(start) OVER (
        PARTITION BY receipt_key ORDER BY batch_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT receipt_key, start AS scd_valid_from, status,
       lead(start) OVER (PARTITION BY receipt_key ORDER BY start) AS scd_valid_to,
       md5(receipt_key || '|' || start) AS scd_id
FROM versions
