WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, m AS (
  SELECT DISTINCT customer_id, year(odate) * 12 + month(odate) - 1 AS m
  FROM l WHERE customer_id IS NOT NULL AND odate IS NOT NULL
), c AS (
  SELECT customer_id, m, MIN(m) OVER (PARTITION BY customer_id) AS cohort FROM m
), a AS (
  SELECT cohort, m - cohort AS months_since, COUNT(*) AS active_customers FROM c GROUP BY 1, 2
)
SELECT printf('%04d-%02d', CAST(cohort // 12 AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since,
       MAX(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort) AS cohort_size,
       active_customers
FROM a
