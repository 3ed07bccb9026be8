WITH runs AS (
    SELECT extracted_at,
           max(max(id)) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM user_extracts GROUP BY extracted_at
),
appended AS (
    SELECT extracted_at, gender FROM user_extracts JOIN runs USING (extracted_at)
    WHERE mark IS NULL OR id > mark
)
SELECT extracted_at, unnest(['table', 'view', 'ephemeral']) AS materialization, gender, count(*) AS ct
FROM user_extracts GROUP BY extracted_at, gender
UNION ALL
SELECT runs.extracted_at, 'incremental', gender, count(*)
FROM runs JOIN appended ON appended.extracted_at <= runs.extracted_at
GROUP BY runs.extracted_at, gender
