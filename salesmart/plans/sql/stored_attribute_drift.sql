SELECT 'dim_customer' AS dimension, [CAST(i.customer_id AS VARCHAR)] AS key_parts,
       [CAST(s.customer_name AS VARCHAR), CAST(s.segment AS VARCHAR)] AS stored_values,
       [CAST(i.customer_name AS VARCHAR), CAST(i.segment AS VARCHAR)] AS load_values,
       (SELECT COUNT(*) FROM order_lines l WHERE l.customer_id IS NOT DISTINCT FROM i.customer_id) AS line_count
FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_name, segment, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST, segment NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1) i JOIN (SELECT customer_id, customer_name, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST, segment NULLS LAST, customer_type NULLS LAST, created_date NULLS LAST) AS rn
    FROM known_customers
  ) WHERE rn = 1) s ON i.customer_id IS NOT DISTINCT FROM s.customer_id
WHERE i.customer_name IS DISTINCT FROM s.customer_name OR i.segment IS DISTINCT FROM s.segment
UNION ALL
SELECT 'dim_product' AS dimension, [CAST(i.product_id AS VARCHAR)] AS key_parts,
       [CAST(s.product_name AS VARCHAR), CAST(s.category AS VARCHAR), CAST(s.sub_category AS VARCHAR)] AS stored_values,
       [CAST(i.product_name AS VARCHAR), CAST(i.category AS VARCHAR), CAST(i.sub_category AS VARCHAR)] AS load_values,
       (SELECT COUNT(*) FROM order_lines l WHERE l.product_id IS NOT DISTINCT FROM i.product_id) AS line_count
FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, product_name, category, sub_category, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1) i JOIN (SELECT product_id, product_name, category, sub_category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST, product_category_code NULLS LAST) AS rn
    FROM known_products
  ) WHERE rn = 1) s ON i.product_id IS NOT DISTINCT FROM s.product_id
WHERE i.product_name IS DISTINCT FROM s.product_name OR i.category IS DISTINCT FROM s.category OR i.sub_category IS DISTINCT FROM s.sub_category
UNION ALL
SELECT 'dim_order' AS dimension, [CAST(i.order_id AS VARCHAR)] AS key_parts,
       [CAST(s.order_priority AS VARCHAR), CAST(s.ship_mode AS VARCHAR)] AS stored_values,
       [CAST(i.order_priority AS VARCHAR), CAST(i.ship_mode AS VARCHAR)] AS load_values,
       (SELECT COUNT(*) FROM order_lines l WHERE l.order_id IS NOT DISTINCT FROM i.order_id) AS line_count
FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, order_priority, ship_mode, row_number() OVER (PARTITION BY order_id ORDER BY order_priority NULLS LAST, ship_mode NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1) i JOIN (SELECT order_id, order_priority, ship_mode FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_priority NULLS LAST, ship_mode NULLS LAST, order_type NULLS LAST) AS rn
    FROM known_orders
  ) WHERE rn = 1) s ON i.order_id IS NOT DISTINCT FROM s.order_id
WHERE i.order_priority IS DISTINCT FROM s.order_priority OR i.ship_mode IS DISTINCT FROM s.ship_mode
UNION ALL
SELECT 'dim_location' AS dimension, [i.city, i.state, i.country] AS key_parts,
       [s.region] AS stored_values, [i.region] AS load_values,
       (SELECT COUNT(*) FROM order_lines l WHERE l.city IS NOT DISTINCT FROM i.city AND l.state IS NOT DISTINCT FROM i.state AND l.country IS NOT DISTINCT FROM i.country) AS line_count
FROM (SELECT city, state, country, MIN(region) AS region FROM order_lines GROUP BY 1, 2, 3) i
JOIN (SELECT * EXCLUDE (rn) FROM (
    SELECT city, state, country, region, row_number() OVER (PARTITION BY city, state, country
           ORDER BY region NULLS LAST, location_key NULLS LAST) AS rn FROM known_locations
  ) WHERE rn = 1) s ON i.city IS NOT DISTINCT FROM s.city AND i.state IS NOT DISTINCT FROM s.state AND i.country IS NOT DISTINCT FROM s.country
WHERE i.region IS DISTINCT FROM s.region
