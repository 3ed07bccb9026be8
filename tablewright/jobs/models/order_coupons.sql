SELECT * FROM (
    SELECT id AS order_id, generate_subscripts(string_split(coupon_codes, ','), 1)::INT AS code_index,
           unnest(string_split(coupon_codes, ',')) AS coupon_code
    FROM raw_orders
)
WHERE coupon_code != ''
