WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
), ranked AS (
  SELECT customer_id, odate, customer_name, segment,
         row_number() OVER (PARTITION BY customer_id, odate
                            ORDER BY customer_name NULLS LAST, segment NULLS LAST) AS rn
  FROM l WHERE customer_id IS NOT NULL AND odate IS NOT NULL
), days AS (
  SELECT *, lag(odate) OVER w AS before, lag(customer_name) OVER w AS name_before,
         lag(segment) OVER w AS segment_before
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY odate)
), versions AS (
  SELECT *, lead(odate) OVER (PARTITION BY customer_id ORDER BY odate) AS next_from FROM days
  WHERE before IS NULL OR customer_name IS DISTINCT FROM name_before
     OR segment IS DISTINCT FROM segment_before
)
SELECT customer_id, customer_name, segment, odate AS valid_from,
       CAST(next_from - 1 AS DATE) AS valid_to, next_from IS NULL AS is_current
FROM versions
