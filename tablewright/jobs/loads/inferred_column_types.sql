WITH headers AS (SELECT file_name, string_split(header_text, ',') AS header FROM csv_headers),
records AS (
    SELECT file_name, list_transform(
               regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM csv_lines WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
),
fields AS (
    SELECT file_name, generate_subscripts(f, 1) AS column_index, unnest(f) AS v
    FROM records JOIN headers USING (file_name) WHERE len(f) = len(header)
),
header_columns AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_index, unnest(header) AS column_name
    FROM headers
)
SELECT file_name, column_index::INT AS column_index, column_name,
       CASE WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001' AND try_cast(v AS DATE) IS NOT NULL)
                 FILTER (v IS NOT NULL) THEN 'date'
            WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND v >= '0001'
                          AND try_cast(v AS TIMESTAMP) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'timestamp'
            ELSE 'string'
       END AS inferred_type,
       count(v) AS value_count,
       if(inferred_type = 'string', greatest(65535, max(strlen(v))), NULL)::INT AS text_length
FROM header_columns LEFT JOIN fields USING (file_name, column_index)
GROUP BY file_name, column_index, column_name
