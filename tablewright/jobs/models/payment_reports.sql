SELECT call_no, order_id, count(*) AS payment_count, sum(amount)::BIGINT AS total_cents
FROM raw_payments
JOIN (VALUES (1, 'credit_card', 2000), (2, 'gift_card', 0), (3, 'o''clock', 0)) calls(call_no, method, minimum)
  ON payment_method = method AND amount >= minimum
GROUP BY call_no, order_id
