WITH records AS (
    SELECT line_id, regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){9}') AS is_sound,
           list_transform(
               regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM csv_lines WHERE file_name = 'members'
),
judged AS (
    SELECT *, CASE WHEN NOT is_sound THEN NULL
                   WHEN length(f[2]) > 20 THEN 'full_name'
                   WHEN length(f[8]) > 10 THEN 'postal_code'
                   WHEN length(f[9]) > 300 THEN 'note' END AS bad_column
    FROM records
)
SELECT if(is_sound, 'too_long', 'malformed') AS outcome, line_id, bad_column
FROM judged WHERE NOT is_sound OR bad_column IS NOT NULL
UNION ALL BY NAME
SELECT 'loaded' AS outcome, f[1] AS id, f[2] AS full_name, f[8] AS postal_code, f[9] AS note
FROM judged WHERE is_sound AND bad_column IS NULL
