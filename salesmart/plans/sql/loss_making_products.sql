SELECT product_id, COUNT(*) AS line_count, COALESCE(SUM(sales), 0) AS sales_total,
       SUM(profit) AS profit_total
FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1 HAVING SUM(profit) < 0
