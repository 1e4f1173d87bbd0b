WITH stored AS (
  SELECT customer_id, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST,
           segment NULLS LAST, customer_type NULLS LAST, created_date NULLS LAST) AS rn
    FROM known_customers
  ) WHERE rn = 1
), own AS (
  SELECT customer_id, segment FROM (
    SELECT customer_id, segment, row_number() OVER (PARTITION BY customer_id
           ORDER BY customer_name NULLS LAST, segment NULLS LAST) AS rn
    FROM order_lines
  ) WHERE rn = 1
), seg AS (
  SELECT o.customer_id, CASE WHEN EXISTS (SELECT 1 FROM stored s WHERE s.customer_id IS NOT DISTINCT FROM o.customer_id)
                             THEN (SELECT s.segment FROM stored s WHERE s.customer_id IS NOT DISTINCT FROM o.customer_id)
                             ELSE o.segment END AS segment
  FROM own o
)
SELECT g.segment, COUNT(*) AS line_count, SUM(l.sales) AS sales_total
FROM order_lines l JOIN seg g ON l.customer_id IS NOT DISTINCT FROM g.customer_id
GROUP BY 1
