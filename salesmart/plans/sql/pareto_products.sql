WITH p AS (
  SELECT product_id, COALESCE(SUM(sales), 0) AS sales_total FROM order_lines
  WHERE product_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY sales_total DESC, product_id) AS rank,
         SUM(sales_total) OVER (ORDER BY sales_total DESC, product_id ROWS UNBOUNDED PRECEDING)
           / SUM(sales_total) OVER () AS cumulative_share
  FROM p
)
SELECT CAST(rank AS INTEGER) AS rank, product_id, sales_total, cumulative_share FROM r
WHERE rank <= COALESCE((SELECT MIN(rank) FROM r WHERE cumulative_share >= 0.8), (SELECT MAX(rank) FROM r))
