WITH versions AS (FROM user_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY id))
SELECT v.id, v.email, md5(concat(v.id, '|', v.updated_at)) AS scd_id, v.updated_at AS scd_valid_from,
       CASE WHEN u.id IS NULL THEN TIMESTAMP '2025-07-01'
            WHEN u.updated_at > v.updated_at THEN u.updated_at END AS scd_valid_to
FROM versions v LEFT JOIN raw_users u ON u.id = v.id
UNION ALL
SELECT u.id, u.email, md5(concat(u.id, '|', u.updated_at)), u.updated_at, NULL
FROM raw_users u LEFT JOIN versions v ON v.id = u.id
WHERE v.id IS NULL OR u.updated_at > v.updated_at
