WITH o AS (
  SELECT order_id, SUM(sales) AS value, MIN(market) AS market FROM order_lines
  WHERE order_id IS NOT NULL GROUP BY 1 HAVING SUM(sales) IS NOT NULL
)
SELECT market, COUNT(*) AS order_count, median(value) AS median_order_value FROM o GROUP BY 1
