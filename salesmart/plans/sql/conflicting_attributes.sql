WITH d AS (
  SELECT 'customer' AS dimension, [customer_id] AS key_parts, COUNT(DISTINCT (customer_name, segment)) AS v0,
         COUNT(*) AS line_count FROM order_lines GROUP BY customer_id
  UNION ALL
  SELECT 'product', [product_id], COUNT(DISTINCT (product_name, category, sub_category)), COUNT(*)
  FROM order_lines GROUP BY product_id
  UNION ALL
  SELECT 'order', [order_id], COUNT(DISTINCT (order_priority, ship_mode)), COUNT(*)
  FROM order_lines GROUP BY order_id
  UNION ALL
  SELECT 'location', [city, state, country], COUNT(DISTINCT (region,)), COUNT(*)
  FROM order_lines GROUP BY city, state, country
)
SELECT dimension, key_parts, v0 AS variant_count, line_count FROM d WHERE v0 >= 2
