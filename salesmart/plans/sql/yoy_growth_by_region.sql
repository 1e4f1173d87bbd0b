WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, y AS (
  SELECT region, CAST(year(odate) AS INTEGER) AS year, COALESCE(SUM(sales), 0) AS sales_total
  FROM l WHERE odate IS NOT NULL GROUP BY 1, 2
)
SELECT a.region, a.year, a.sales_total, b.sales_total AS prev_sales,
       CASE WHEN b.sales_total <> 0 THEN (a.sales_total - b.sales_total) / b.sales_total END AS growth
FROM y a LEFT JOIN y b ON a.region IS NOT DISTINCT FROM b.region AND b.year = a.year - 1
