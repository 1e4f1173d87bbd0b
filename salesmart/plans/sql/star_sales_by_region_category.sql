WITH products AS (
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
), places AS (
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
), l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate FROM order_lines
)
SELECT CAST(year(l.odate) AS INTEGER) AS year, CAST(quarter(l.odate) AS INTEGER) AS quarter,
       pl.region, p.category, COUNT(*) AS line_count, SUM(l.sales) AS sales_total
FROM l
LEFT JOIN products p ON p.product_id IS NOT DISTINCT FROM l.product_id
LEFT JOIN places pl ON pl.city IS NOT DISTINCT FROM l.city AND pl.state IS NOT DISTINCT FROM l.state
                   AND pl.country IS NOT DISTINCT FROM l.country
GROUP BY 1, 2, 3, 4
