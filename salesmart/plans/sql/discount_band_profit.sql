SELECT band, COUNT(*) AS line_count, SUM(sales) AS sales_total, SUM(profit) AS profit_total,
       COUNT(*) FILTER (WHERE profit < 0) AS loss_lines
FROM (
  SELECT *, CASE WHEN discount IS NULL THEN 'unknown'
                 WHEN isnan(discount) OR discount > 0.4 THEN 'high'
                 WHEN discount > 0.2 THEN 'mid'
                 WHEN discount > 0 THEN 'low'
                 ELSE 'none' END AS band
  FROM order_lines
) GROUP BY 1
