WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, c AS (
  SELECT CAST(year(odate) AS INTEGER) AS year, category, COALESCE(SUM(sales), 0) AS sales_total
  FROM l WHERE odate IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN SUM(sales_total) OVER (PARTITION BY year) <> 0
               THEN sales_total / SUM(sales_total) OVER (PARTITION BY year) END AS year_share
FROM c
