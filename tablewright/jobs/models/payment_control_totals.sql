SELECT count(*) AS row_count, count(amount) AS amount_count, sum(amount)::BIGINT AS total_cents,
       min(amount) AS least_cents, max(amount) AS greatest_cents, max(id) AS greatest_id
FROM raw_payments
