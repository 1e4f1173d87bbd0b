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
