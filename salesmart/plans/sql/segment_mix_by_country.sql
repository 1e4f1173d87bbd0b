WITH s AS (
  SELECT country, segment, COUNT(DISTINCT customer_id) AS customer_count,
         COALESCE(SUM(sales), 0) AS sales_total
  FROM order_lines GROUP BY 1, 2
)
SELECT *, CASE WHEN SUM(sales_total) OVER (PARTITION BY country) <> 0
               THEN sales_total / SUM(sales_total) OVER (PARTITION BY country) END AS sales_share
FROM s
