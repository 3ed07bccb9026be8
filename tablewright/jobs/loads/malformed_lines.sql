WITH measured AS (
    SELECT line_id, file_name, csv_text, len(string_split(header_text, ',')) AS width,
           len(string_split(regexp_replace(csv_text, '"[^"]*"', '', 'g'), ',')) AS found
    FROM csv_lines LEFT JOIN csv_headers USING (file_name)
)
SELECT line_id, file_name,
       CASE WHEN width IS NULL THEN 'no_header'
            WHEN csv_text = '' THEN 'blank'
            WHEN NOT regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'quoting'
            WHEN found != width THEN 'field_count'
       END AS reason,
       if(reason = 'field_count', found, NULL)::INT AS found_fields
FROM measured
WHERE reason IS NOT NULL
