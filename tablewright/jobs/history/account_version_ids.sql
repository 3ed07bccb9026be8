SELECT id, extracted_at, md5(concat(id, '|', updated_at)) AS scd_id FROM user_extracts
