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
