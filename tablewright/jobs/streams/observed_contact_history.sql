WITH openers AS (
    FROM user_extracts
    QUALIFY [email, ip_address]
        IS DISTINCT FROM lag([email, ip_address]) OVER (PARTITION BY id ORDER BY extracted_at)
)
SELECT id, extracted_at AS scd_valid_from, email, ip_address,
       lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS scd_valid_to
FROM openers
