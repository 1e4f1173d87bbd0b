WITH customers AS (
  SELECT customer_id, customer_name, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY stored DESC, customer_name NULLS LAST, segment NULLS LAST) AS rn
    FROM (SELECT customer_id, customer_name, segment, true AS stored FROM known_customers UNION ALL SELECT customer_id, customer_name, segment, false FROM order_lines)
  ) WHERE rn = 1
), products AS (
  SELECT product_id, product_name, category, sub_category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stored DESC, product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST) AS rn
    FROM (SELECT product_id, product_name, category, sub_category, true AS stored FROM known_products UNION ALL SELECT product_id, product_name, category, sub_category, false FROM order_lines)
  ) WHERE rn = 1
), orders_known AS (
  SELECT order_id, order_priority, ship_mode FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY stored DESC, order_priority NULLS LAST, ship_mode NULLS LAST) AS rn
    FROM (SELECT order_id, order_priority, ship_mode, true AS stored FROM known_orders UNION ALL SELECT order_id, order_priority, ship_mode, false FROM order_lines)
  ) WHERE rn = 1
), places AS (
  SELECT city, state, country, region FROM (
    SELECT *, row_number() OVER (PARTITION BY city, state, country ORDER BY stored DESC, region NULLS LAST) AS rn
    FROM (SELECT city, state, country, region, true AS stored FROM known_locations UNION ALL SELECT city, state, country, region, false FROM order_lines)
  ) WHERE rn = 1
), l AS (
  SELECT * EXCLUDE (year), CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate FROM order_lines
), d AS (
  SELECT *, CASE WHEN year(odate) BETWEEN 2011 AND 2015 THEN odate END AS day FROM l
)
SELECT d.order_id, o.order_priority, o.ship_mode, d.customer_id, c.customer_name, c.segment,
       d.product_id, p.product_name, p.category, p.sub_category, d.city, d.state, d.country, g.region,
       CAST(strftime(odate, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(day) AS INTEGER) AS year,
       CAST(quarter(day) AS INTEGER) AS quarter, CAST(month(day) AS INTEGER) AS month,
       dayofweek(day) IN (0, 6) AS is_weekend, d.sales AS sales_amount, d.quantity,
       d.profit AS profit_amount, d.discount AS discount_rate, d.shipping_cost
FROM d
LEFT JOIN customers c ON c.customer_id IS NOT DISTINCT FROM d.customer_id
LEFT JOIN products p ON p.product_id IS NOT DISTINCT FROM d.product_id
LEFT JOIN orders_known o ON o.order_id IS NOT DISTINCT FROM d.order_id
LEFT JOIN places g ON g.city IS NOT DISTINCT FROM d.city AND g.state IS NOT DISTINCT FROM d.state
                  AND g.country IS NOT DISTINCT FROM d.country
