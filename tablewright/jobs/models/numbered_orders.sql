SELECT row_number() OVER (
           ORDER BY order_date NULLS FIRST, user_id NULLS FIRST, id NULLS FIRST, status NULLS FIRST
       ) AS row_no,
       order_date, user_id, id, status
FROM raw_orders
