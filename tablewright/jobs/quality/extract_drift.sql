WITH live AS (SELECT u.*, extracted_at FROM raw_users u, (SELECT DISTINCT extracted_at FROM user_extracts)),
sides AS (SELECT *, 1 AS side FROM user_extracts UNION ALL BY NAME SELECT *, -1 AS side FROM live),
surplus AS (
    SELECT extracted_at, 'all' AS column_set, sum(side) AS extra FROM sides
    GROUP BY extracted_at, id, first_name, last_name, email, gender, ip_address, updated_at
    UNION ALL
    SELECT extracted_at, 'names', sum(side) FROM sides GROUP BY extracted_at, first_name, gender
)
SELECT extracted_at, column_set, sum(extra)::BIGINT AS row_count_difference,
       sum(greatest(extra, 0))::BIGINT AS only_in_extract,
       sum(greatest(-extra, 0))::BIGINT AS only_in_users, sum(abs(extra))::BIGINT AS mismatched_rows
FROM surplus GROUP BY extracted_at, column_set
