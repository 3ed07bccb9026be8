SELECT store_code, receipt_no, id, status, updated_at, batch_no
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
QUALIFY rank() OVER (PARTITION BY store_code, receipt_no ORDER BY batch_no DESC NULLS LAST) = 1
