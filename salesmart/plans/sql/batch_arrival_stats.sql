WITH f AS (
  SELECT batch_id, file_name, COUNT(*) AS n,
         MIN(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
                  THEN TRY_CAST(event_time AS TIMESTAMP) END) AS sent
  FROM order_lines WHERE batch_id IS NOT NULL GROUP BY 1, 2
)
SELECT f.batch_id, COUNT(*) AS file_count, SUM(n) AS row_count, MIN(sent) AS first_event_time,
       MAX(lf.written_at) AS last_written_at, COUNT(*) > 1 AS resent
FROM f LEFT JOIN landing_files lf USING (file_name) GROUP BY 1
