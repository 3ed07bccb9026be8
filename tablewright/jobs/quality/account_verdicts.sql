WITH measured(test_name, severity, failures) AS (
    SELECT 'id_unique', 'error', count(id) FROM (SELECT id FROM raw_users GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'id_relationships', 'error', count(id) FROM raw_users ANTI JOIN raw_customers USING (id)
    UNION ALL
    SELECT 'updated_at_not_null', 'error', count(*) FROM raw_users WHERE updated_at IS NULL
    UNION ALL
    SELECT 'email_not_null', 'warn', least(count(*), 1) FROM raw_users WHERE email IS NULL
    UNION ALL
    SELECT 'email_unique', 'warn', count(email)
    FROM (SELECT email FROM raw_users GROUP BY email HAVING count(*) > 1)
    UNION ALL
    SELECT 'gender_accepted_values', 'warn', count(DISTINCT gender) FROM raw_users
    WHERE gender NOT IN ('Female', 'Male', 'Non-binary')
)
SELECT *, if(failures = 0, 'pass', severity) AS verdict FROM measured
