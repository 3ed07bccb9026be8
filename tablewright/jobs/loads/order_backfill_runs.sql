WITH RECURSIVE days AS (
    SELECT order_date, sum(count(*)) OVER (ORDER BY order_date)::BIGINT AS so_far,
           sum(count(*)) OVER ()::BIGINT AS total
    FROM raw_orders WHERE order_date IS NOT NULL GROUP BY order_date
),
runs(run_no, rows_before, target_rows) AS (
    SELECT 0, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT run_no + 1, target_rows, min(so_far)
    FROM runs JOIN days ON target_rows < total AND so_far >= least(target_rows + (total + 5) // 6, total)
    GROUP BY run_no, target_rows
)
SELECT run_no, min(order_date) AS first_day, max(order_date) AS last_day,
       target_rows - rows_before AS rows_loaded, target_rows
FROM runs JOIN days ON so_far > rows_before AND so_far <= target_rows
GROUP BY run_no, rows_before, target_rows
UNION ALL
SELECT (SELECT max(run_no) + 1 FROM runs), NULL, NULL, count(*) - count(order_date), count(*)
FROM raw_orders HAVING count(*) > count(order_date)
