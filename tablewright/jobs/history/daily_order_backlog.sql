WITH RECURSIVE winners AS (
    SELECT id, status, updated_at, batch_no
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_no ORDER BY updated_at DESC, status DESC NULLS LAST) = 1
),
sightings AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_no NULLS FIRST) AS step FROM winners),
open_after(id, step, status, start) AS (
    SELECT id, step, status, updated_at FROM sightings WHERE step = 1
    UNION ALL
    SELECT o.id, s.step,
           if(s.updated_at > o.start, s.status, o.status),
           if(s.updated_at > o.start AND s.status IS DISTINCT FROM o.status, s.updated_at, o.start)
    FROM open_after o JOIN sightings s ON s.id = o.id AND s.step = o.step + 1
),
versions AS (
    SELECT status, start::DATE AS first_day, (lead(start) OVER (PARTITION BY id ORDER BY start))::DATE AS end_day
    FROM (SELECT DISTINCT id, status, start FROM open_after)
),
calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE AS metric_day FROM versions
)
SELECT metric_day, status,
       count(*) FILTER (first_day = metric_day) AS entered,
       count(*) FILTER (end_day = metric_day) AS exited,
       count(*) FILTER (first_day <= metric_day AND (end_day IS NULL OR end_day > metric_day)) AS order_count
FROM calendar, versions
GROUP BY ALL
