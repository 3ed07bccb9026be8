-- The points that each order's payments earn. Refunds take points back.
-- The few rates are looked up in a map: a join would shuffle all payments onto four keys.
WITH rates AS (
    SELECT map_from_entries(collect_list((payment_method, points_per_unit))) FROM {point_rates}
), rated AS (
    SELECT order_id, sum(bigint(amount) * rate) AS rated_cents
    FROM (SELECT *, (TABLE rates)[payment_method] AS rate FROM {raw_payments})
    WHERE rate IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, {whole_units}(rated_cents) AS points FROM rated
