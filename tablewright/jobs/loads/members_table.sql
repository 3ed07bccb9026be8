WITH records AS (
    SELECT file_name, list_transform(
               regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM csv_lines WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
)
SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS full_name, try_cast(f[3] AS BOOLEAN) AS subscribed,
       try_cast(f[4] AS INT) AS tenure, try_cast(f[5] AS DOUBLE) AS balance,
       try_cast(f[6] AS DATE) AS joined_on, try_cast(f[7] AS TIMESTAMP) AS created_at,
       f[8] AS postal_code, f[9] AS note
FROM records
WHERE file_name = 'members' AND len(f) = 9
  AND (f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]+') AND id IS NOT NULL)
  AND (f[3] IS NULL OR lower(f[3]) IN ('true', 'false'))
  AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+') AND tenure IS NOT NULL)
  AND (f[5] IS NULL OR regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') AND isfinite(balance))
  AND (f[6] IS NULL OR regexp_full_match(f[6], '\d{4}-\d\d-\d\d') AND year(joined_on) > 0)
  AND (f[7] IS NULL OR regexp_full_match(f[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND year(created_at) > 0)
