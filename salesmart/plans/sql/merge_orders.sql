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
