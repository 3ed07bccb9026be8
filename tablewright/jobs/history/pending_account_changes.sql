WITH versions AS (
    SELECT id, updated_at AS start, md5(concat(id, '|', updated_at)) AS scd_id FROM user_extracts
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY id)
)
SELECT u.id, 'insert' AS scd_change_type, email, md5(concat(u.id, '|', updated_at)) AS scd_id,
       updated_at AS scd_valid_from, NULL::TIMESTAMP AS scd_valid_to
FROM raw_users u LEFT JOIN versions v ON v.id = u.id WHERE v.id IS NULL OR updated_at > start
UNION ALL
SELECT id, 'update', email, scd_id, updated_at, updated_at
FROM raw_users JOIN versions USING (id) WHERE updated_at > start
UNION ALL
SELECT id, 'delete', NULL, scd_id, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01'
FROM versions ANTI JOIN raw_users USING (id)
