SELECT 'DIM_DATE' AS table_name, 'overwrite' AS mode, CAST(1826 AS BIGINT) AS row_count
UNION ALL
SELECT 'DIM_CUSTOMER', 'overwrite', COUNT(*) FROM (
WITH incoming AS (
  SELECT customer_id, customer_name, segment, 'Retail' AS customer_type, DATE '2025-12-31' AS created_date FROM (
  SELECT * FROM (
    SELECT customer_id, customer_name, segment, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST, segment NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1
  )
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST, segment NULLS LAST, customer_type NULLS LAST, created_date NULLS LAST) AS rn FROM known_customers
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.customer_id IS NOT DISTINCT FROM i.customer_id)
)
UNION ALL
SELECT 'DIM_PRODUCT', 'overwrite', COUNT(*) FROM (
WITH incoming AS (
  SELECT product_id, product_name, category, sub_category, replace(category, ' ', '_') AS product_category_code FROM (
  SELECT * FROM (
    SELECT product_id, product_name, category, sub_category, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1
  )
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST, product_category_code NULLS LAST) AS rn FROM known_products
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.product_id IS NOT DISTINCT FROM i.product_id)
)
UNION ALL
SELECT 'DIM_LOCATION', 'overwrite', COUNT(*) FROM (
WITH incoming AS (
  SELECT city, state, country, MIN(region) AS region, CAST(('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE 'S' || CAST(length(city) AS VARCHAR) || ':' || city END || '|' || CASE WHEN state IS NULL THEN 'N' ELSE 'S' || CAST(length(state) AS VARCHAR) || ':' || state END || '|' || CASE WHEN country IS NULL THEN 'N' ELSE 'S' || CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15)) AS BIGINT) AS location_key FROM order_lines GROUP BY 1, 2, 3
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state, country ORDER BY region NULLS LAST, location_key NULLS LAST) AS rn FROM known_locations
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.city IS NOT DISTINCT FROM i.city AND s.state IS NOT DISTINCT FROM i.state AND s.country IS NOT DISTINCT FROM i.country)
)
UNION ALL
SELECT 'DIM_ORDER', 'overwrite', COUNT(*) FROM (
WITH incoming AS (
  SELECT order_id, order_priority, ship_mode, 'Standard' AS order_type FROM (
  SELECT * FROM (
    SELECT order_id, order_priority, ship_mode, row_number() OVER (PARTITION BY order_id ORDER BY order_priority NULLS LAST, ship_mode NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1
  )
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_priority NULLS LAST, ship_mode NULLS LAST, order_type NULLS LAST) AS rn FROM known_orders
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_id IS NOT DISTINCT FROM i.order_id)
)
UNION ALL
SELECT 'FACT_SALES', 'append', COUNT(*) FROM order_lines
WHERE batch_id IS NULL OR batch_id NOT IN (
  SELECT batch_id FROM loaded_batches WHERE table_name = 'FACT_SALES' AND batch_id IS NOT NULL)
