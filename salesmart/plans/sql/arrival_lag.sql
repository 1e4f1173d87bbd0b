WITH sent AS (
  SELECT file_name, MIN(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
                             THEN TRY_CAST(event_time AS TIMESTAMP) END) AS event_time
  FROM order_lines GROUP BY 1
), lag AS (
  SELECT s.file_name, s.event_time, f.written_at,
         CAST(floor(epoch_us(f.written_at - s.event_time) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM sent s JOIN landing_files f USING (file_name) WHERE s.event_time IS NOT NULL
)
SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS file_count,
       COUNT(*) FILTER (WHERE lag_seconds > 3600) AS late_file_count, MAX(lag_seconds) AS max_lag_seconds
FROM lag GROUP BY 1
