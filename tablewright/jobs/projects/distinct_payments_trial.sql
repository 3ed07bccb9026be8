WITH sides(is_live) AS (VALUES (true), (false)),
payments AS (SELECT true AS is_live, * FROM raw_payments UNION ALL SELECT DISTINCT false, * FROM raw_payments),
paid_orders AS (
    SELECT is_live, id, user_id, cents
    FROM sides CROSS JOIN raw_orders
    LEFT JOIN (SELECT is_live, order_id AS id, sum(amount) AS cents FROM payments GROUP BY 1, 2) USING (is_live, id)
),
paying_customers AS (
    SELECT is_live, id, cents
    FROM sides CROSS JOIN raw_customers
    LEFT JOIN (SELECT is_live, user_id AS id, sum(cents) AS cents FROM paid_orders GROUP BY 1, 2) USING (is_live, id)
),
all_rows(relation_name, is_live, whole_row, cents) AS (
    SELECT 'stg_payments', is_live, [id::TEXT, order_id::TEXT, payment_method, amount::TEXT], amount FROM payments
    UNION ALL SELECT 'orders', is_live, [id::TEXT, user_id::TEXT, cents::TEXT], cents FROM paid_orders
    UNION ALL SELECT 'customers', is_live, [id::TEXT, cents::TEXT], cents FROM paying_customers
),
counted AS (
    SELECT relation_name, count(*) FILTER (is_live) AS live, count(*) FILTER (NOT is_live) AS trial,
           sum(cents) FILTER (is_live) AS live_sum, sum(cents) FILTER (NOT is_live) AS trial_sum
    FROM all_rows GROUP BY relation_name, whole_row
    UNION ALL SELECT unnest(['stg_payments', 'orders', 'customers']), 0, 0, NULL, NULL
)
SELECT relation_name, sum(live)::BIGINT AS live_rows, sum(trial)::BIGINT AS trial_rows,
       sum(greatest(live - trial, 0))::BIGINT AS only_in_live, sum(greatest(trial - live, 0))::BIGINT AS only_in_trial,
       sum(live_sum)::BIGINT AS live_cents, sum(trial_sum)::BIGINT AS trial_cents
FROM counted GROUP BY relation_name
