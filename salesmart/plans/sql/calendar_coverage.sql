WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT CAST(year(odate) AS INTEGER) AS year, COUNT(*) AS line_count,
       CASE WHEN year(odate) IS NOT NULL THEN year(odate) BETWEEN 2011 AND 2015 END AS in_calendar
FROM l GROUP BY 1, 3
