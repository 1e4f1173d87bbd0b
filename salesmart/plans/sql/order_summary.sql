WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT order_id, MIN(customer_id) AS customer_id, MIN(odate) AS order_date, COUNT(*) AS line_count,
       COUNT(DISTINCT product_id) AS product_count,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity_total,
       COALESCE(SUM(sales), 0) AS sales_total, COALESCE(SUM(profit), 0) AS profit_total
FROM l WHERE order_id IS NOT NULL GROUP BY 1
