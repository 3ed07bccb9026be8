SELECT id, extracted_at, first_name, last_name, email, updated_at
FROM user_extracts
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY lower(trim(email, ' ')))
