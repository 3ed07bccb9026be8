SELECT id AS order_id, len(codes)::INT AS code_count, len(list_distinct(codes))::INT AS distinct_codes
FROM (SELECT id, regexp_extract_all(coupon_codes, '[^,]+') AS codes FROM raw_orders)
WHERE codes IS NOT NULL
