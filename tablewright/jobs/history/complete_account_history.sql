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
    SELECT *, [first_name, last_name, email, gender, ip_address, updated_at::VARCHAR] AS state FROM stays
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id, stay ORDER BY extracted_at)
)
SELECT id, extracted_at AS scd_valid_from, first_name, last_name, email, gender, ip_address, updated_at,
       coalesce(lead(extracted_at) OVER (PARTITION BY id, stay ORDER BY extracted_at), missed_at) AS scd_valid_to
FROM openers
