SELECT payment_method,
       (payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')) IS NOT FALSE AS is_accepted,
       count(*) AS row_count, count(*) - count(p.id) AS null_ids,
       count(*) - count(amount) AS null_amounts, count(order_id) - count(o.id) AS orphans
FROM raw_payments p LEFT JOIN (SELECT DISTINCT id FROM raw_orders) o ON o.id = p.order_id
GROUP BY payment_method
