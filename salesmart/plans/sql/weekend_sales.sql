WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT CAST(year(odate) AS INTEGER) AS year, dayofweek(odate) IN (0, 6) AS is_weekend,
       COUNT(*) AS line_count, COALESCE(SUM(sales), 0) AS sales_total
FROM l WHERE odate IS NOT NULL GROUP BY 1, 2
