WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, d AS (
  SELECT odate AS order_date, COUNT(*) AS line_count, COALESCE(SUM(sales), 0) AS day_sales
  FROM l WHERE odate IS NOT NULL GROUP BY 1
)
SELECT order_date, line_count, day_sales,
       SUM(day_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_sales
FROM d
