WITH seen AS (
  SELECT customer_id, segment, COUNT(*) AS line_count FROM order_lines
  WHERE customer_id IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2
), stored AS (
  SELECT customer_id,
         COALESCE(list_sort(list_distinct(list(segment) FILTER (WHERE segment IS NOT NULL))), []) AS stored_segments
  FROM known_customers WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT s.customer_id, s.segment, k.stored_segments, s.line_count
FROM seen s JOIN stored k USING (customer_id)
WHERE NOT list_contains(k.stored_segments, s.segment)
