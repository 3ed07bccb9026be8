WITH runs AS (
    SELECT extracted_at, row_number() OVER in_order AS run_no,
           first_value(max(updated_at)) OVER in_order AS first_mark,
           max(max(updated_at)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM user_extracts GROUP BY extracted_at
    WINDOW in_order AS (ORDER BY extracted_at)
)
SELECT e.* FROM user_extracts e JOIN runs USING (extracted_at)
WHERE run_no = 1 OR (first_mark IS NOT NULL AND updated_at > mark)
QUALIFY run_no = max(run_no) OVER (PARTITION BY id)
