SELECT 'raw_customers' AS origin, id, first_name, last_name FROM raw_customers
UNION ALL SELECT 'raw_users', id, first_name, last_name FROM raw_users
UNION ALL SELECT 'people', id, first_name, last_name FROM people
UNION ALL SELECT 'placeholder', -1, 'Unknown', NULL
