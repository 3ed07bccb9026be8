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
    FROM stays
    WINDOW seen AS (PARTITION BY id, stay ORDER BY extracted_at)
    QUALIFY row_number() OVER seen = 1
         OR (first_value(updated_at) OVER seen IS NOT NULL
             AND updated_at > max(updated_at) OVER (seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)
SELECT id, extracted_at, email, gender, updated_at AS scd_valid_from,
       coalesce(lead(updated_at) OVER (PARTITION BY id, stay ORDER BY extracted_at), missed_at) AS scd_valid_to
FROM openers
