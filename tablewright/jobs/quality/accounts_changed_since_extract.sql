WITH compared AS (
    SELECT coalesce(u.id, c.id) AS id,
           CASE WHEN c.id IS NULL THEN 'added' WHEN u.id IS NULL THEN 'removed' ELSE 'changed' END AS diff_kind,
           concat_ws(',',
               if(u.first_name IS DISTINCT FROM c.first_name, 'first_name', NULL),
               if(u.last_name IS DISTINCT FROM c.last_name, 'last_name', NULL),
               if(u.email IS DISTINCT FROM c.email, 'email', NULL),
               if(u.gender IS DISTINCT FROM c.gender, 'gender', NULL),
               if(u.ip_address IS DISTINCT FROM c.ip_address, 'ip_address', NULL),
               if(u.updated_at IS DISTINCT FROM c.updated_at, 'updated_at', NULL)) AS differing
    FROM (FROM user_extracts QUALIFY extracted_at = max(extracted_at) OVER ()) c
    FULL JOIN raw_users u ON u.id = c.id
)
SELECT id, diff_kind, if(diff_kind = 'changed', differing, NULL) AS changed_columns
FROM compared WHERE diff_kind != 'changed' OR differing != ''
