WITH dated AS (SELECT id, subscribed, created_at::DATE AS day FROM people WHERE created_at IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS metric_day FROM dated),
series AS (SELECT DISTINCT subscribed FROM dated)
SELECT metric_day, s.subscribed, count(id) AS number_of_people,
       sum(count(id)) OVER (PARTITION BY s.subscribed ORDER BY metric_day)::BIGINT AS running_total
FROM (FROM calendar, series) s
LEFT JOIN dated d ON d.day = metric_day AND d.subscribed IS NOT DISTINCT FROM s.subscribed
GROUP BY metric_day, s.subscribed
