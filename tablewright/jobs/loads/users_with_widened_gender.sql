SELECT id, email, gender, (SELECT greatest(10, max(length(gender)))::INT FROM user_extracts) AS gender_width
FROM user_extracts e
WHERE (id > (SELECT max(id) FROM user_extracts WHERE extracted_at < e.extracted_at)) IS NOT FALSE
