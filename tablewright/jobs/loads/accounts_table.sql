WITH records AS (
    SELECT file_name, list_transform(
               regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM csv_lines WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
)
SELECT try_cast(f[1] AS BIGINT) AS account_id, f[2] AS branch_code, try_cast(f[3] AS BIGINT) AS seats,
       try_cast(f[4] AS DECIMAL(28, 6)) AS rate, f[7] = '1' AS flag, f[8] AS fiscal_year
FROM records
WHERE file_name = 'accounts' AND len(f) = 11
  AND (f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]+') AND account_id IS NOT NULL)
  AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND seats IS NOT NULL)
  AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND rate IS NOT NULL)
  AND (f[7] IS NULL OR f[7] IN ('0', '1'))
