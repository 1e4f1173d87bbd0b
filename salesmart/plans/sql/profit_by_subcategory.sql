SELECT category, sub_category, COUNT(*) AS line_count, SUM(sales) AS sales_total,
       SUM(profit) AS profit_total,
       CASE WHEN SUM(sales) <> 0 THEN SUM(profit) / SUM(sales) END AS margin
FROM order_lines GROUP BY 1, 2
