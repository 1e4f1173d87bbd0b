SELECT 'dim_customer' AS dimension, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.customer_id IS NOT DISTINCT FROM i.customer_id)) d WHERE d.customer_id IS NOT DISTINCT FROM l.customer_id)) AS unresolved_rows,
       COUNT(DISTINCT (customer_id,)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.customer_id IS NOT DISTINCT FROM i.customer_id)) d WHERE d.customer_id IS NOT DISTINCT FROM l.customer_id)) AS unresolved_keys,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.customer_id IS NOT DISTINCT FROM i.customer_id)) GROUP BY ALL HAVING COUNT(*) > 1)) AS repeated_keys
FROM order_lines l
UNION ALL
SELECT 'dim_product' AS dimension, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.product_id IS NOT DISTINCT FROM i.product_id)) d WHERE d.product_id IS NOT DISTINCT FROM l.product_id)) AS unresolved_rows,
       COUNT(DISTINCT (product_id,)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.product_id IS NOT DISTINCT FROM i.product_id)) d WHERE d.product_id IS NOT DISTINCT FROM l.product_id)) AS unresolved_keys,
       (SELECT COUNT(*) FROM (SELECT product_id FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.product_id IS NOT DISTINCT FROM i.product_id)) GROUP BY ALL HAVING COUNT(*) > 1)) AS repeated_keys
FROM order_lines l
UNION ALL
SELECT 'dim_order' AS dimension, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_id IS NOT DISTINCT FROM i.order_id)) d WHERE d.order_id IS NOT DISTINCT FROM l.order_id)) AS unresolved_rows,
       COUNT(DISTINCT (order_id,)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_id IS NOT DISTINCT FROM i.order_id)) d WHERE d.order_id IS NOT DISTINCT FROM l.order_id)) AS unresolved_keys,
       (SELECT COUNT(*) FROM (SELECT order_id FROM (WITH incoming AS (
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
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_id IS NOT DISTINCT FROM i.order_id)) GROUP BY ALL HAVING COUNT(*) > 1)) AS repeated_keys
FROM order_lines l
UNION ALL
SELECT 'dim_location' AS dimension, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
  SELECT city, state, country, MIN(region) AS region, CAST(('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE 'S' || CAST(length(city) AS VARCHAR) || ':' || city END || '|' || CASE WHEN state IS NULL THEN 'N' ELSE 'S' || CAST(length(state) AS VARCHAR) || ':' || state END || '|' || CASE WHEN country IS NULL THEN 'N' ELSE 'S' || CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15)) AS BIGINT) AS location_key FROM order_lines GROUP BY 1, 2, 3
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state, country ORDER BY region NULLS LAST, location_key NULLS LAST) AS rn FROM known_locations
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.city IS NOT DISTINCT FROM i.city AND s.state IS NOT DISTINCT FROM i.state AND s.country IS NOT DISTINCT FROM i.country)) d WHERE d.city IS NOT DISTINCT FROM l.city AND d.state IS NOT DISTINCT FROM l.state AND d.country IS NOT DISTINCT FROM l.country)) AS unresolved_rows,
       COUNT(DISTINCT (city, state, country,)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (WITH incoming AS (
  SELECT city, state, country, MIN(region) AS region, CAST(('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE 'S' || CAST(length(city) AS VARCHAR) || ':' || city END || '|' || CASE WHEN state IS NULL THEN 'N' ELSE 'S' || CAST(length(state) AS VARCHAR) || ':' || state END || '|' || CASE WHEN country IS NULL THEN 'N' ELSE 'S' || CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15)) AS BIGINT) AS location_key FROM order_lines GROUP BY 1, 2, 3
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state, country ORDER BY region NULLS LAST, location_key NULLS LAST) AS rn FROM known_locations
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.city IS NOT DISTINCT FROM i.city AND s.state IS NOT DISTINCT FROM i.state AND s.country IS NOT DISTINCT FROM i.country)) d WHERE d.city IS NOT DISTINCT FROM l.city AND d.state IS NOT DISTINCT FROM l.state AND d.country IS NOT DISTINCT FROM l.country)) AS unresolved_keys,
       (SELECT COUNT(*) FROM (SELECT city, state, country FROM (WITH incoming AS (
  SELECT city, state, country, MIN(region) AS region, CAST(('0x' || substr(md5(CASE WHEN city IS NULL THEN 'N' ELSE 'S' || CAST(length(city) AS VARCHAR) || ':' || city END || '|' || CASE WHEN state IS NULL THEN 'N' ELSE 'S' || CAST(length(state) AS VARCHAR) || ':' || state END || '|' || CASE WHEN country IS NULL THEN 'N' ELSE 'S' || CAST(length(country) AS VARCHAR) || ':' || country END), 1, 15)) AS BIGINT) AS location_key FROM order_lines GROUP BY 1, 2, 3
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state, country ORDER BY region NULLS LAST, location_key NULLS LAST) AS rn FROM known_locations
  ) WHERE rn = 1
)
SELECT * FROM stored
UNION ALL
SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.city IS NOT DISTINCT FROM i.city AND s.state IS NOT DISTINCT FROM i.state AND s.country IS NOT DISTINCT FROM i.country)) GROUP BY ALL HAVING COUNT(*) > 1)) AS repeated_keys
FROM order_lines l
UNION ALL
SELECT 'dim_date' AS dimension, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE d IS NULL OR d NOT BETWEEN DATE '2011-01-01' AND DATE '2015-12-31') AS unresolved_rows,
       COUNT(DISTINCT CASE WHEN d IS NULL OR d NOT BETWEEN DATE '2011-01-01' AND DATE '2015-12-31'
                           THEN COALESCE(strftime(d, '%Y%m%d'), 'null') END) AS unresolved_keys,
       0 AS repeated_keys
FROM (SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS d FROM order_lines)
