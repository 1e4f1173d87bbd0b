WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT 'customer' AS dimension, COUNT(*) AS missing_rows, COUNT(DISTINCT COALESCE(customer_id, chr(0))) AS missing_keys
FROM l WHERE NOT EXISTS (SELECT 1 FROM known_customers k WHERE k.customer_id IS NOT DISTINCT FROM l.customer_id)
UNION ALL
SELECT 'product', COUNT(*), COUNT(DISTINCT COALESCE(product_id, chr(0)))
FROM l WHERE NOT EXISTS (SELECT 1 FROM known_products k WHERE k.product_id IS NOT DISTINCT FROM l.product_id)
UNION ALL
SELECT 'order', COUNT(*), COUNT(DISTINCT COALESCE(order_id, chr(0)))
FROM l WHERE NOT EXISTS (SELECT 1 FROM known_orders k WHERE k.order_id IS NOT DISTINCT FROM l.order_id)
UNION ALL
SELECT 'location', COUNT(*), COUNT(DISTINCT (city, state, country))
FROM l WHERE NOT EXISTS (SELECT 1 FROM known_locations k WHERE k.city IS NOT DISTINCT FROM l.city
                         AND k.state IS NOT DISTINCT FROM l.state AND k.country IS NOT DISTINCT FROM l.country)
UNION ALL
SELECT 'date', COUNT(*), COUNT(DISTINCT COALESCE(order_date, chr(0)))
FROM l WHERE odate IS NULL OR odate NOT BETWEEN DATE '2011-01-01' AND DATE '2015-12-31'
