WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, d AS (
  SELECT customer_id, odate, MIN(order_id) AS first_id FROM l
  WHERE customer_id IS NOT NULL AND odate IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY odate) AS rn,
         lead(odate) OVER (PARTITION BY customer_id ORDER BY odate) AS nxt
  FROM d
)
SELECT customer_id, odate AS first_order_date, first_id AS first_order_id,
       CAST(nxt - odate AS INTEGER) AS days_to_second_order
FROM r WHERE rn = 1
