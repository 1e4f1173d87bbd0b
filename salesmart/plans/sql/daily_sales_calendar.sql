WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST(order_date AS TIMESTAMP)::DATE END AS odate
  FROM order_lines
)
, d AS (
  SELECT odate, COUNT(*) AS n, SUM(sales) AS s FROM l
  WHERE odate BETWEEN DATE '2011-01-01' AND DATE '2014-12-31' GROUP BY 1
)
SELECT CAST(g.date AS DATE) AS date, COALESCE(d.n, 0) AS line_count, COALESCE(d.s, 0) AS sales_total
FROM generate_series(DATE '2011-01-01', DATE '2014-12-31', INTERVAL 1 DAY) AS g(date)
LEFT JOIN d ON d.odate = CAST(g.date AS DATE)
