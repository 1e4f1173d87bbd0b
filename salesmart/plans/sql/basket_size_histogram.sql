SELECT basket_size, COUNT(*) AS order_count FROM (
  SELECT order_id, COUNT(*) AS basket_size FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1
) GROUP BY 1
