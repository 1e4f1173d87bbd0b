WITH c AS (
  SELECT customer_id, COALESCE(SUM(sales), 0) AS sales_total,
         COUNT(DISTINCT order_id) AS order_count, COUNT(*) AS line_count
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, sales_total, order_count, line_count FROM (
  SELECT *, row_number() OVER (ORDER BY sales_total DESC, customer_id) AS rank FROM c
) WHERE rank <= 10
