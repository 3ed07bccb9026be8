WITH openers AS (
    FROM user_extracts
    QUALIFY [email, gender] IS DISTINCT FROM lag([email, gender]) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT id, extracted_at AS scd_valid_from, first_name, last_name, email, gender, ip_address,
       md5(concat(id, '|', extracted_at)) AS scd_id,
       lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS scd_valid_to
FROM openers
