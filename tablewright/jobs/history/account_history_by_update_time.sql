WITH openers AS (
    FROM user_extracts
    WINDOW seen AS (PARTITION BY id ORDER BY extracted_at)
    QUALIFY row_number() OVER seen = 1
         OR (first_value(updated_at) OVER seen IS NOT NULL
             AND updated_at > max(updated_at) OVER (seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)
SELECT id, extracted_at, first_name, last_name, email, gender, ip_address,
       md5(concat(id, '|', updated_at)) AS scd_id, updated_at AS scd_valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY extracted_at) AS scd_valid_to
FROM openers
