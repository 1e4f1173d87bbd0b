SELECT ship_mode, order_priority, COUNT(*) AS line_count, SUM(shipping_cost) AS shipping_total,
       SUM(sales) AS sales_total,
       CASE WHEN SUM(sales) <> 0 THEN SUM(shipping_cost) / SUM(sales) END AS shipping_share
FROM order_lines GROUP BY 1, 2
