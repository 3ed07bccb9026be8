WITH runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no,
           lead(extracted_at) OVER (ORDER BY extracted_at) AS next_run
    FROM user_extracts GROUP BY extracted_at
),
sightings AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY id ORDER BY run_no) AS stay
    FROM user_extracts JOIN runs USING (extracted_at)
),
stays AS (
    SELECT *, first_value(next_run) OVER (PARTITION BY id, stay ORDER BY run_no DESC) AS missed_at
    FROM sightings
),
openers AS (
    FROM stays QUALIFY [email] IS DISTINCT FROM lag([email]) OVER (PARTITION BY id, stay ORDER BY extracted_at)
),
versions AS (
    SELECT id, email, extracted_at AS scd_valid_from,
           coalesce(lead(extracted_at) OVER (PARTITION BY id, stay ORDER BY extracted_at), missed_at,
                    'infinity') AS scd_valid_to
    FROM openers
)
SELECT o.id AS order_id, user_id, order_date, email, scd_valid_from
FROM raw_orders o
LEFT JOIN versions v ON v.id = o.user_id AND scd_valid_from <= order_date AND order_date < scd_valid_to
