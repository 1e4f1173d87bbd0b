WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
SELECT customer_id, MAX(odate) AS last_order_date,
       CAST(DATE '2015-01-01' - MAX(odate) AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency, COALESCE(SUM(sales), 0) AS monetary
FROM l WHERE customer_id IS NOT NULL GROUP BY 1
