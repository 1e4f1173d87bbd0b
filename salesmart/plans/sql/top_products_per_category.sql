WITH p AS (
  SELECT category, product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity_total,
         COALESCE(SUM(sales), 0) AS sales_total
  FROM order_lines WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, quantity_total, sales_total FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY quantity_total DESC, product_id) AS rank
  FROM p
) WHERE rank <= 3
