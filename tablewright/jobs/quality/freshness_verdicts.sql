WITH expectations(source_name, column_name, severity, days) AS (
    VALUES
        ('raw_orders', 'updated_at', 'error', 1),
        ('raw_users', 'updated_at', 'error', 7),
        ('people', 'created_at', 'warn', 1),
        ('user_extracts', 'extracted_at', 'warn', 92)
),
times(source_name, moment) AS (
    SELECT 'raw_orders', updated_at FROM raw_orders
    UNION ALL SELECT 'raw_users', updated_at FROM raw_users
    UNION ALL SELECT 'people', created_at FROM people
    UNION ALL SELECT 'user_extracts', extracted_at FROM user_extracts
)
SELECT source_name, column_name, severity,
    if(
        bool_or(moment BETWEEN TIMESTAMP '2025-07-01' - to_days(days) AND TIMESTAMP '2025-07-01'),
        'pass',
        severity
    ) AS verdict
FROM expectations LEFT JOIN times USING (source_name)
GROUP BY source_name, column_name, severity
