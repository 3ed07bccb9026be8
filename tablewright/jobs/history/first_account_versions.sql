SELECT *, md5(concat(id, '|', updated_at)) AS scd_id, updated_at AS scd_updated_at,
       updated_at AS scd_valid_from, NULL::TIMESTAMP AS scd_valid_to
FROM raw_users
